"""Main text of web pages from flat text blocks.

A page is cut into text blocks at its block-level tags. Each block is
described by its word count and link density, those of its two neighbours, and
whether the page's own markup puts it into an article or into page furniture
(navigation, adverts, comments and the like). A decision tree, grown on the
labelled blocks in ``LABELLED_BLOCKS`` and ``LABELLED_PAGES``, tells text from
furniture. The words of the text blocks are returned in page order.

Many pages wrap all they have in a form, or in an element whose name speaks of
a menu. So markup only counts as furniture while running text is left outside:
if all of it lies inside, the element that holds most of the page's words is
taken for a wrapper.
"""

from __future__ import annotations

import html
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Blocks read off web pages by hand, one row each: words and link density of the
# block, of the one before and of the one after, inside furniture, inside an
# article, and whether the block is main text.
LABELLED_BLOCKS = [
    # words, density, before: words, density, after: words, density, furniture, article, text
    (1, 1.0, 0, 0.0, 1, 1.0, 1, 0, 0), (2, 1.0, 1, 1.0, 1, 1.0, 1, 0, 0), (3, 1.0, 2, 1.0, 9, 0.0, 1, 0, 0),
    (9, 0.0, 3, 1.0, 6, 0.0, 1, 0, 0), (40, 0.0, 1, 1.0, 60, 0.0, 1, 0, 0), (12, 0.2, 80, 0.0, 0, 0.0, 1, 0, 0),
    (25, 0.0, 30, 0.0, 22, 0.0, 1, 0, 0), (4, 0.0, 50, 0.0, 18, 0.0, 1, 1, 0), (70, 0.0, 90, 0.0, 75, 0.0, 1, 1, 0),
    (1, 0.0, 60, 0.0, 3, 1.0, 1, 1, 0), (150, 0.0, 120, 0.0, 90, 0.0, 1, 0, 0), (6, 0.5, 8, 0.0, 7, 0.5, 1, 1, 0),
    (8, 0.0, 9, 0.0, 70, 0.0, 0, 1, 1), (1, 0.0, 8, 0.0, 40, 0.0, 0, 1, 1), (2, 0.0, 90, 0.0, 85, 0.0, 0, 1, 1),
    (120, 0.0, 8, 0.0, 66, 0.0, 0, 1, 1), (45, 0.1, 60, 0.0, 50, 0.1, 0, 1, 1), (5, 0.0, 3, 0.0, 4, 0.0, 0, 1, 1),
    (3, 1.0, 40, 0.0, 35, 0.0, 0, 1, 1), (1, 0.0, 1, 0.0, 12, 0.0, 0, 1, 1), (300, 0.0, 0, 0.0, 0, 0.0, 0, 1, 1),
    (60, 0.0, 55, 0.0, 70, 0.0, 0, 0, 1), (30, 0.1, 42, 0.0, 51, 0.0, 0, 0, 1), (18, 0.0, 45, 0.0, 38, 0.1, 0, 0, 1),
    (7, 0.0, 5, 0.0, 64, 0.0, 0, 0, 1), (90, 0.2, 4, 0.0, 3, 0.5, 0, 0, 1), (14, 0.0, 0, 0.0, 0, 0.0, 0, 0, 1),
    (11, 0.0, 33, 0.0, 2, 1.0, 0, 0, 1), (6, 0.0, 22, 0.0, 27, 0.0, 0, 0, 1), (210, 0.0, 0, 0.0, 8, 0.0, 0, 0, 1),
    (2, 1.0, 3, 1.0, 2, 1.0, 0, 0, 0), (4, 1.0, 2, 1.0, 40, 0.0, 0, 0, 0), (9, 0.8, 6, 1.0, 5, 1.0, 0, 0, 0),
    (15, 0.9, 44, 0.0, 12, 0.9, 0, 0, 0), (3, 0.7, 30, 0.1, 3, 0.7, 0, 0, 0), (20, 0.6, 2, 1.0, 1, 1.0, 0, 0, 0),
]

# Invented pages whose markup names neither article nor furniture, so that the words and links of a block and of its
# neighbours must tell. Each line is a page, each entry a block: its words, a colon and its link density unless that is
# zero, and a plus sign before main text.
LABELLED_PAGES = """
    2:1 1:1 1:1 2:1 6 +9 +64 +48:.1 +35:.4 +71 +12 +55 5 1:1 1:1 1:1 4:1 7:1 8:1 9:.2
    3:1 7 1:1 1:1 1:1 +6 +90 +41:.25 +4 +66 +30:.5 6:.5 2:1 1:1 5 1:1
    22:.1 1:1 1:1 2:1 2:1 +7 +52 +80:.3 +3 +47 +28 8 3:1 2:1 10
    1:1 1:1 1:1 12 +8 +110 +26:.35 +95 +19 4 5:1 6:1 5:1 14 1:1 1:1
    4 1:1 1:1 1:1 9 +11 +38 +2 +44:.3 +24:.45 +60 7 1:1 2:1
    2:1 2:1 18 2:1 2:1 +5 +75 +33:.5 +58 +21:.3 +40 3:1 4:1 16:.6 3:1 15:.5 4:1 6
    1:1 3:1 2:1 +10 +43 +36 +9 +51 +62:.2 2:1 11 2:1 1:1
    5 2:1 1:1 8 2:1 +4 +130 +6 +85 +70:.4 +31 1:1 1:1 7 1:1
    1:1 1:1 25:.8 20:.7 30:.9 5 2:1 1:1
    +7 +49 +27:.4 +5 +88
    1:1 2:1 1:1 +8 +63 +37 +71 8
    2:1 1:1 2:1 +6 +45 +3 +92 +56 6
    1:1 2:1 1:1 +62 +5 +48 6 1:1 1:1
    2:1 1:1 +40 +9 +36 2:1 1:1
    1:1 3:1 +27 +4 +58 +7 +33
    2:1 1:1 +85 2:1 +44 3:1
    1:1 2:1 +7 +70 +54 +24
    +12 +50 +18
    2:1 1:1 +9 +33 +140
    +6 +80 +65 +41
    +3
    +8
    +2 +9
    +4 +7 +5
"""

# Tags whose content is never shown as text, or belongs to a form control.
_HIDDEN = {"template", "select", "datalist", "optgroup", "option", "button", "svg", "object", "canvas", "audio", "video"}
# Hidden tags whose content is no markup and lasts until their end tag.
_RAW = {"script", "style", "noscript", "title", "textarea", "iframe", "noembed", "noframes"}
# Open tags that a start tag closes.
_CLOSES = {"option": {"option"}, "optgroup": {"option", "optgroup"}, "button": {"button"}, "select": {"select"},
           "input": {"select"}, "textarea": {"select"}}
# Start tags that end a drawing or formula left open.
_ENDS_FOREIGN = {"b", "big", "blockquote", "body", "br", "center", "code", "dd", "div", "dl", "dt", "em", "embed", "h1",
                 "h2", "h3", "h4", "h5", "h6", "head", "hr", "i", "img", "li", "listing", "menu", "meta", "nobr", "ol",
                 "p", "pre", "ruby", "s", "small", "span", "strong", "strike", "sub", "sup", "table", "tt", "u", "ul", "var"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "del", "dfn", "em", "font", "i", "img",
           "ins", "kbd", "label", "mark", "nobr", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike",
           "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_CLOSED_BY_NEXT = {"p", "li", "dt", "dd", "tr", "td", "th"}
_FURNITURE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog", "fieldset"}
_ARTICLE_TAGS = {"article", "main"}
# Words in class names, ids and roles that mark page furniture.
_FURNITURE_NAMES = {
    "ad", "ads", "advert", "adverts", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
    "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "copyright", "disqus", "footer",
    "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice",
    "notification", "pagination", "popup", "promo", "promotion", "related", "replies", "reply", "search", "share",
    "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}
# Furniture of these names never wraps an article. Its elements have negative numbers.
_NEVER_WRAPPERS = {
    "ad", "ads", "advert", "adverts", "advertisement", "comment", "comments", "consent", "cookie", "cookies", "disqus",
    "gdpr", "newsletter", "popup", "promo", "promotion", "related", "replies", "reply", "sponsor", "sponsored",
}

# A comment, a tag (with quoted attributes if its quotes are closed), a declaration, or a tag cut off by the page's end.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+(?=>)|[^>]*+)(?:>|\Z)|<[!?][^>]*>""", re.S)
_HREF = re.compile(r"""(?<![\w-])href\s*=""", re.I)
# Names that tell what else a page has or lacks, such as ``has-sidebar`` and ``no-comments``.
_ABOUT_OTHERS = re.compile(r"(?:has|have|no|not|with|without|hide|show)[-_]")
_RUNNING_WORDS = 20  # a block of so many words, most of them not linked, is running text
_NAMES = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)


def _furniture_names(attributes: str) -> set[str]:
    """The words for furniture among an element's class names, id and role."""
    names = (name for m in _NAMES.finditer(attributes) for value in m.groups() if value for name in value.lower().split())
    return {word for name in names if not _ABOUT_OTHERS.match(name) for word in re.split(r"[^a-z]+", name)} & _FURNITURE_NAMES


def _without_wrappers(blocks: list[tuple]) -> list[tuple[str, int, float, bool, bool]]:
    """The blocks with a yes or no for their furniture elements, after leaving wrappers out."""
    wrappers: set[int] = set()
    running = [b for b in blocks if b[1] >= _RUNNING_WORDS and b[2] < 0.5]
    words = sum(b[1] for b in blocks)
    while running and all(b[3] - wrappers for b in running):
        sizes: dict[int, int] = {}
        for b in blocks:
            for element in b[3] - wrappers:
                if element > 0:
                    sizes[element] = sizes.get(element, 0) + b[1]
        # Of elements of one size, the outer one was opened first.
        size, element = max(((n, -e) for e, n in sizes.items()), default=(0, 0))
        if 2 * size <= words:
            break
        wrappers.add(-element)
    return [(*b[:3], bool(b[3] - wrappers), b[4]) for b in blocks]


def text_blocks(page: str) -> list[tuple[str, int, float, bool, bool]]:
    """``(text, words, link density, in furniture, in article)`` of each block in page order."""
    blocks: list[tuple[str, int, float, frozenset[int], bool]] = []
    parts: list[str] = []
    linked: list[str] = []
    # name, furniture elements around and with it, article, hidden, drawing or formula
    open_tags: list[tuple] = [("", frozenset(), False, False, False)]
    in_link = 0  # how many tags were open at the link's start
    at = 0

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            n, links = len(text.split()), len(" ".join(linked).split())
            _, furniture, article, _, _ = open_tags[-1]
            blocks.append((text, n, min(links / n, 1.0), furniture, article))
        parts.clear()
        linked.clear()

    def close_last(names: set[str]) -> None:
        """Close the innermost open tag of these names and all tags in it."""
        for i in range(len(open_tags) - 1, 0, -1):
            if open_tags[i][0] in names:
                del open_tags[i:]
                break

    while True:
        tag = _TAG.search(page, at)
        piece = page[at: tag.start() if tag else len(page)]
        if piece and not open_tags[-1][3]:
            parts.append(piece)
            if in_link:
                linked.append(piece)
        if not tag:
            break
        at = tag.end()
        name = (tag.group(2) or "").lower()
        if not name:
            continue
        ends = bool(tag.group(1))
        if not ends and name in _ENDS_FOREIGN and open_tags[-1][4]:
            close()
            while open_tags[-1][4]:
                open_tags.pop()
        if name == "a":
            in_link = len(open_tags) if not ends and _HREF.search(tag.group(3)) else 0
        if name in _INLINE:
            continue
        close()
        if ends:
            close_last({name})
            if len(open_tags) < in_link:  # a link without an end ends with what it stands in
                in_link = 0
            continue
        if name in _CLOSES:
            close_last(_CLOSES[name])
        foreign = open_tags[-1][4]
        if name in _RAW and not foreign:
            end = re.compile(rf"</{name}(?=[\s/>])[^>]*>", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif name not in _VOID and name not in ("html", "body", "head"):
            foreign = foreign or name in ("svg", "math")
            if foreign and tag.group(3).endswith("/"):
                continue
            if name not in _HIDDEN and (open_tags[-1][0] == "p" or open_tags[-1][0] == name and name in _CLOSED_BY_NEXT):
                open_tags.pop()
                if len(open_tags) < in_link:
                    in_link = 0
            _, furniture, article, hidden, _ = open_tags[-1]
            named = _furniture_names(tag.group(3)) if name != "main" else set()
            if named or name in _FURNITURE_TAGS:
                furniture |= {-at if named & _NEVER_WRAPPERS else at}
            open_tags.append((name, furniture, article or name in _ARTICLE_TAGS, hidden or name in _HIDDEN,
                              foreign and name != "foreignobject"))
    close()
    return _without_wrappers(blocks)


def grow_tree(x: np.ndarray, y: np.ndarray, depth: int = 8):
    """A binary decision tree by Gini impurity: ``(feature, limit, low, high)`` or a class at the leaves."""
    if depth == 0 or len(set(y)) < 2:
        return int(2 * y.sum() >= len(y))
    best = None
    for f in range(x.shape[1]):
        for limit in np.unique(x[:, f])[:-1]:
            low = x[:, f] <= limit
            impurity = sum(part.mean() * (1 - part.mean()) * len(part) for part in (y[low], y[~low]))
            if best is None or impurity < best[0] - 1e-12:
                best = (impurity, f, float(limit), low)
    if best is None:
        return int(2 * y.sum() >= len(y))
    _, f, limit, low = best
    return f, limit, grow_tree(x[low], y[low], depth - 1), grow_tree(x[~low], y[~low], depth - 1)


def page_rows(pages: str) -> list[tuple]:
    """The blocks of pages written like ``LABELLED_PAGES``, in the layout of ``LABELLED_BLOCKS``.

    Each block comes three times: as it is, inside furniture, where it would
    not be main text, and inside an article, where it would.
    """
    rows = []
    for page in pages.strip().splitlines():
        entries = page.split()
        sizes = [(int(words), float(density or 0)) for words, _, density in (e.lstrip("+").partition(":") for e in entries)]
        around = [(0, 0.0), *sizes, (0, 0.0)]
        rows += [(*around[i + 1], *around[i], *around[i + 2], *markup) for i, e in enumerate(entries)
                 for markup in ((0, 0, int(e[0] == "+")), (1, 0, 0), (0, 1, 1))]
    return rows


def train_block_tree(rows=None):
    """The tree for labelled blocks in the layout of ``LABELLED_BLOCKS``."""
    table = np.array([*LABELLED_BLOCKS, *page_rows(LABELLED_PAGES)] if rows is None else rows, dtype=float)
    return grow_tree(table[:, :-1], table[:, -1])


def _is_text(tree, features) -> bool:
    while isinstance(tree, tuple):
        f, limit, low, high = tree
        tree = low if features[f] <= limit else high
    return bool(tree)


def main_text(page: str | None, tree) -> str:
    """The page's text blocks joined by one space; empty if there are none."""
    blocks = text_blocks(page or "")
    around = [(0, 0.0), *((b[1], b[2]) for b in blocks), (0, 0.0)]
    return " ".join(b[0] for i, b in enumerate(blocks)
                    if _is_text(tree, (*around[i + 1], *around[i], *around[i + 2], b[3], b[4])))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    A null or empty page has an empty text. Repeated rows keep their own row.
    """
    tree = train_block_tree()

    @F.pandas_udf("string")
    def extract(htmls: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, tree) for h in htmls], dtype=object)

    return (pages.select("page_id", "url", extract("html").alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("bigint")))
