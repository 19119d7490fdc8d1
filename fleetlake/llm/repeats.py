"""Removing passages that an earlier document has too.

A byte goes if it is covered by a ``LENGTH``-byte string that also starts in a
document with a smaller ``doc_id``. Equal strings are found by sorting
suffixes, as in a suffix array, but only where texts may repeat at all:

Whole copies of an earlier text are found by their hashes and go at once. For
the other documents:

1. The *anchor* of a ``LENGTH``-byte string is the smallest hash of the
   ``GRAM``-byte strings in it. Equal strings have equal anchors, so only
   strings whose anchor occurs in two texts matter. About every 18th
   position brings a new anchor.
2. Neighbouring strings with the same shared anchor travel together, as one
   stretch of text, to the task that sorts all strings of that anchor.
3. There the strings are ordered by deep-shallow sorting: a multikey sort over
   the first ``SHALLOW`` bytes, then blind tries for those that agree so far. A
   blind trie compares a group with its first member, branches at the first
   byte where any of them differs and skips all bytes before it.

All strings of an anchor that more than ``CROWDED`` texts share would fill one
task. They are sorted twice: first among the documents of a batch, where all but
the earliest document of equal strings lose them at once, and then what is left
of all batches, string by string over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.storage import stored

LENGTH = 50
GRAM = 16
SHALLOW = 16
CROWDED = 5_000
_CELL_BYTES = 32 << 20
_SORTS_PER_CELL = 64
_SORTED_AT_ONCE = 100_000

_rng = np.random.default_rng(5)
_BYTE = _rng.integers(0, 1 << 63, 256, dtype=np.uint64)
_FACTORS = _rng.integers(0, 1 << 63, 5, dtype=np.uint64) | np.uint64(1)
_PLACES = _rng.integers(0, 1 << 63, LENGTH, dtype=np.uint64) | np.uint64(1)
_INDEX = np.uint64(0xFFFF)  # low bits that hold a document's number in a packed entry


def window_anchors(text: bytes) -> np.ndarray:
    """The anchor of each ``LENGTH``-byte string of ``text``, with its low 16 bits cleared."""
    if len(text) < LENGTH:
        return np.zeros(0, np.uint64)
    hashes = _BYTE[np.frombuffer(text, np.uint8)]
    for i in range(4):  # of 2, 4, 8 and 16 bytes
        hashes = hashes[:-(1 << i)] * _FACTORS[i] + hashes[1 << i:]
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _FACTORS[4]
    for i in range(5):  # smallest of 2, 4, 8, 16 and 32 neighbours, then of all 35
        hashes = np.minimum(hashes[:-(1 << i)], hashes[1 << i:])
    rest = LENGTH - GRAM + 1 - 32
    return np.minimum(hashes[:-rest], hashes[rest:]) & ~_INDEX


def _starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, int)


def _pack_anchors(cells: int):
    """Anchors of a batch of different texts, packed into one row for each cell.

    Of the texts of a batch that share an anchor, two go to the anchor's
    cell; for the others it is already known to be shared.
    """
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("copy_of")
            ids = batch["copy_of"].to_numpy(np.int64)
            found = [np.unique(window_anchors(t.encode("utf-8", "replace"))) for t in batch["text"]]
            entries = np.concatenate([a | np.uint64(i) for i, a in enumerate(found)])
            entries.sort()
            anchors = entries & ~_INDEX
            first = _starts(anchors)
            rank = np.arange(len(entries)) - np.repeat(first, np.diff(np.append(first, len(entries))))
            cell = ((anchors >> np.uint64(16)) % np.uint64(cells)).astype(np.int64)
            rows = []
            for known in (False, True):
                chosen = np.flatnonzero((rank >= 2) == known)
                chosen = chosen[np.argsort(cell[chosen], kind="stable")]
                for part in np.split(chosen, _starts(cell[chosen])[1:]):
                    if len(part):
                        used, local = np.unique((entries[part] & _INDEX).astype(np.int64), return_inverse=True)
                        rows.append((int(cell[part[0]]), known, (anchors[part] | local.astype(np.uint64)).tobytes(),
                                     ids[used].tobytes()))
            yield pd.DataFrame(rows, columns=["cell", "known", "entries", "docs"])
    return pack


def _shared_anchors(rows: pd.DataFrame, crowded: int = CROWDED) -> pd.DataFrame:
    """``copy_of`` and ``anchor`` of each anchor that different texts share; the lowest bit marks crowded ones."""
    entries = [np.frombuffer(e, np.uint64) for e in rows["entries"]]
    docs = np.concatenate([np.frombuffer(d, np.int64)[(e & _INDEX).astype(np.int64)]
                           for e, d in zip(entries, rows["docs"])])
    known = np.repeat(rows["known"].to_numpy(bool), [len(e) for e in entries])
    anchors = np.concatenate(entries) & ~_INDEX
    order = np.lexsort((known, anchors))
    docs, known, anchors = docs[order], known[order], anchors[order]
    first = _starts(anchors)
    sizes = np.diff(np.append(first, len(anchors)))
    counts = np.repeat(np.add.reduceat((~known).astype(int), first) if len(first) else first, sizes)
    anchors = anchors | np.repeat(sizes > crowded, sizes).astype(np.uint64)
    return pd.DataFrame({"copy_of": docs[counts > 1], "anchor": anchors[counts > 1].view(np.int64)})


def _ranks(values: np.ndarray) -> np.ndarray:
    """How many values are smaller, for each value."""
    order = np.argsort(values)
    first = _starts(values[order])
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.repeat(first, np.diff(np.append(first, len(values))))
    return ranks


def deep_shallow_ranks(strings: np.ndarray) -> np.ndarray:
    """Rank of each row of a byte matrix in sorted order; equal rows have equal ranks."""
    n, length = strings.shape
    rank = np.zeros(n, np.int64)
    if n < 2:
        return rank
    # Shallow: refine by eight bytes at a time.
    for at in range(0, min(SHALLOW, length), 8):
        word = np.zeros((n, 8), np.uint8)
        word[:, :min(8, length - at)] = strings[:, at:at + 8]
        by_word = _ranks(word.view(">u8").ravel().astype(np.uint64))
        rank = _ranks(rank << 32 | by_word) if at else by_word
    # Deep: a blind trie for each group that agrees so far, all groups level by level.
    depth = min(SHALLOW, length)
    active = np.arange(n)
    while True:
        active = active[np.bincount(rank, minlength=n)[rank[active]] > 1]
        if not len(active):
            break
        active = active[np.argsort(rank[active], kind="stable")]
        first = _starts(rank[active])
        sizes = np.diff(np.append(first, len(active)))
        differs = strings[active, depth:] != strings[np.repeat(active[first], sizes), depth:]
        at = np.where(differs.any(1), differs.argmax(1), length) if differs.shape[1] else np.full(len(active), length)
        branch = np.repeat(np.minimum.reduceat(at, first), sizes)
        splits = branch < length
        active, branch = active[splits], branch[splits]
        if not len(active):
            break
        group = rank[active]  # ascending
        first = _starts(group)
        rank[active] += (_ranks(group << 8 | strings[active, depth + branch])
                         - np.repeat(first, np.diff(np.append(first, len(active)))))
    return rank


def _sorted_strings(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, ...]]:
    """All strings of ``rows`` in batches of whole anchors: row, document, start, whether an earlier document has it, bytes."""
    rows = rows.sort_values("anchor", kind="stable")
    anchors, docs, starts = (rows[c].to_numpy(np.int64) for c in ("anchor", "doc_id", "start"))
    contents = rows["content"].tolist()
    strings = np.array([len(c) - LENGTH + 1 for c in contents], np.int64)
    bounds, sorted_before = [0], 0
    new_anchors = _starts(anchors)[1:]
    for at, before in zip(new_anchors.tolist(), np.cumsum(strings)[new_anchors - 1].tolist()):
        if before - sorted_before > _SORTED_AT_ONCE:  # whole anchors, in batches of bounded size
            bounds.append(at)
            sorted_before = before
    for low, high in zip(bounds, [*bounds[1:], len(rows)]):
        if low == high:
            continue
        joined = np.frombuffer(b"".join(contents[low:high]), np.uint8)
        n = strings[low:high]
        row = np.repeat(np.arange(high - low), n)
        offset = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        begins = np.cumsum(n + LENGTH - 1) - (n + LENGTH - 1)
        found = np.lib.stride_tricks.sliding_window_view(joined, LENGTH)[begins[row] + offset]
        rank = deep_shallow_ranks(found)
        owner = np.full(rank.max() + 1, np.iinfo(np.int64).max)
        doc = docs[low:high][row]
        np.minimum.at(owner, rank, doc)
        yield row, doc, starts[low:high][row] + offset, doc > owner[rank], found


def _spans(row: np.ndarray, doc: np.ndarray, start: np.ndarray, gone: np.ndarray) -> pd.DataFrame:
    """``doc_id, start, end`` of the strings that are ``gone``, neighbours as one span."""
    at = np.flatnonzero(gone)
    breaks = np.flatnonzero((np.diff(at) != 1) | (np.diff(row[at]) != 0))
    first, last = (at[np.append(0, breaks + 1)], at[np.append(breaks, len(at) - 1)]) if len(at) else (at, at)
    return pd.DataFrame({"doc_id": doc[first], "start": start[first], "end": start[last] + LENGTH})


STRETCHES = "anchor bigint, doc_id bigint, start bigint, end bigint, content binary"


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Stretches of text whose strings have the same anchor, for the given anchors of each document.

    Of crowded anchors come single strings, under a hash of their own, and only
    from the earliest document of the batch that has them. For the others, rows
    without ``content`` tell the spans to remove.
    """
    names = ["anchor", "doc_id", "start", "content"]
    for batch in batches:
        calm, crowded = [], []
        for doc_id, text, shared in zip(batch["doc_id"], batch["text"], batch["_anchors"]):
            if text is None:  # of a row that shares its key with a text
                continue
            raw = text.encode("utf-8", "replace")
            anchors, shared = window_anchors(raw), shared.view(np.uint64)
            first = _starts(anchors)
            last = np.append(first[1:], len(anchors))
            for rows, mark in ((calm, 0), (crowded, 1)):
                chosen = shared[(shared & np.uint64(1)) == mark] & ~_INDEX
                rows += [(int(anchors[first[i]]) >> 16, doc_id, int(first[i]), raw[first[i]:last[i] + LENGTH - 1])
                         for i in np.flatnonzero(np.isin(anchors[first], chosen)).tolist()]
        yield pd.DataFrame(calm, columns=names).assign(end=None)[["anchor", "doc_id", "start", "end", "content"]]
        for row, doc, start, gone, strings in _sorted_strings(pd.DataFrame(crowded, columns=names)):
            yield _spans(row, doc, start, gone).assign(anchor=lambda spans: spans["doc_id"], content=None)
            left = strings[~gone]
            key = (_BYTE[left] * _PLACES).sum(1, dtype=np.uint64) >> np.uint64(16)
            content = left.tobytes()
            yield pd.DataFrame({"anchor": key.astype(np.int64), "doc_id": doc[~gone], "start": start[~gone], "end": None,
                                "content": [content[i:i + LENGTH] for i in range(0, len(content), LENGTH)]})


def _repeated_spans(rows: pd.DataFrame) -> pd.DataFrame:
    """Spans whose strings also start in an earlier document; all strings of an anchor are among ``rows``."""
    known = rows["content"].isna()
    return pd.concat([rows.loc[known, ["doc_id", "start", "end"]].astype(np.int64),
                      *(_spans(*found[:4]) for found in _sorted_strings(rows[~known]))])


def _with_key(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that have a key.

    Both joins by key read exactly these rows and columns, so that Spark
    shuffles the texts once and uses the result for both.
    """
    return docs.where("doc_id IS NOT NULL")


def repeated_spans(docs: DataFrame, crowded: int = CROWDED) -> DataFrame:
    """``doc_id, start, end``: byte spans of ``docs`` to remove; spans may overlap."""
    keyed = _with_key(docs)
    docs = docs.select("doc_id", "text").where("doc_id IS NOT NULL AND text IS NOT NULL")
    size = docs.agg(F.sum(F.octet_length("text").cast("bigint"))).first()[0] or 0
    cells = size // _CELL_BYTES + 1
    text_hash = F.xxhash64("text")
    copies = docs.select("doc_id", F.octet_length("text").cast("bigint").alias("end"), text_hash.alias("copy_of"),
                         F.xxhash64(F.lit(1), "text").alias("check"))
    firsts = copies.groupBy("copy_of", "check").agg(F.min("doc_id").alias("first"))
    whole = (copies.where(F.col("end") >= LENGTH).join(firsts, ["copy_of", "check"]).where("doc_id > first")
             .select("doc_id", F.lit(0).cast("bigint").alias("start"), "end"))
    packed = (docs.select(text_hash.alias("copy_of"), "text")
              .mapInPandas(_pack_anchors(cells), "cell bigint, known boolean, entries binary, docs binary"))
    shared = stored(packed.groupBy("cell").applyInPandas(lambda rows: _shared_anchors(rows, crowded), "copy_of bigint, anchor bigint")
                    .join(firsts, "copy_of").select(F.col("first").alias("doc_id"), "anchor"), "repeats")

    anchors = shared.groupBy("doc_id").agg(F.collect_list("anchor").alias("_anchors"))
    return (keyed.join(anchors, "doc_id").mapInPandas(_stretches, STRETCHES)
            .withColumn("cell", F.pmod("anchor", F.lit(_SORTS_PER_CELL * cells)))
            .groupBy("cell").applyInPandas(_repeated_spans, "doc_id bigint, start bigint, end bigint")).union(whole)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of spans as separate spans in order; touching spans become one."""
    merged: list[list[int]] = []
    for start, end in sorted(zip(starts, ends)):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return [(int(a), int(b)) for a, b in merged]


def whole_characters(raw: bytes, start: int, end: int) -> tuple[int, int]:
    """The largest span within ``start`` and ``end`` that cuts no UTF-8 character."""
    while start < end and raw[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(raw) and raw[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def remove_repeats(docs: DataFrame, crowded: int = CROWDED, characters: bool = False) -> DataFrame:
    """``docs`` plus ``kept`` (the remaining bytes of ``text``), ``n_removed`` and ``n_spans``.

    With ``characters`` a character stays unless all its bytes go, so that
    ``kept`` is UTF-8 text.
    A null text keeps no bytes. Rows without a ``doc_id`` stay whole, and no
    other row is compared with them. Rows that share a ``doc_id`` are one
    document: they never repeat each other, but lose what either repeats.
    """
    spans = repeated_spans(docs, crowded).groupBy("doc_id").agg(
        F.collect_list("start").alias("_starts"), F.collect_list("end").alias("_ends"))

    @F.pandas_udf("kept binary, n_removed bigint, n_spans bigint")
    def cut(texts: pd.Series, starts: pd.Series, ends: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts, starts, ends):
            raw = text.encode("utf-8", "replace")
            gone = [] if a is None else [(s, min(e, len(raw))) for s, e in merge_spans(a, b) if s < len(raw)]
            if characters:
                gone = [(s, e) for s, e in (whole_characters(raw, *span) for span in gone) if s < e]
            pieces = zip([0, *(e for _, e in gone)], [*(s for s, _ in gone), len(raw)])
            kept = b"".join(raw[s:e] for s, e in pieces) if gone else raw
            rows.append((kept, len(raw) - len(kept), len(gone)))
        return pd.DataFrame(rows, columns=["kept", "n_removed", "n_spans"])

    keyed = _with_key(docs).join(spans, "doc_id", "left").select(*docs.columns, "_starts", "_ends")
    no_spans = F.lit(None).cast("array<bigint>")
    unkeyed = docs.where("doc_id IS NULL").select("*", no_spans.alias("_starts"), no_spans.alias("_ends"))
    joined = keyed.union(unkeyed).withColumn("_cut", cut(F.coalesce("text", F.lit("")), "_starts", "_ends"))
    return joined.select(*[joined[c] for c in docs.columns], "_cut.kept", "_cut.n_removed", "_cut.n_spans")


def cut_texts(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars``, if there, counted anew."""
    # All other columns travel as one, so that none of their names can clash.
    others = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *[F.col(c).alias(f"c{i}") for i, c in enumerate(others)]).alias("others"))
    text = F.when(F.col("text").isNotNull(), F.col("kept").cast("string"))
    columns = {"doc_id": F.col("doc_id"), "text": text, "n_chars": F.char_length(text).cast("bigint")}
    columns |= {c: F.col(f"others.c{i}") for i, c in enumerate(others)}
    return remove_repeats(packed, characters=True).select(*[columns[c].alias(c) for c in docs.columns])
