"""SQL LIKE without an escape character, and glob patterns as LIKE."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Candidate escape characters, used only when absent from the pattern, so
# that every character of the pattern keeps its LIKE meaning.
_ESCAPE_CANDIDATES = "\u0001\u0002\u0003\u0004\u0005\u0006\u0007\u000e\u000f"


def _free_escape(pattern: str) -> str:
    for ch in _ESCAPE_CANDIDATES:
        if ch not in pattern:
            return ch
    raise ValueError("pattern uses every candidate escape character")


def like_plain(column: Column, pattern: str) -> Column:
    """``column LIKE pattern`` where ``%`` and ``_`` are wildcards and every
    other character, backslash included, matches only itself."""
    return F.like(column, F.lit(pattern), F.lit(_free_escape(pattern)))


def glob_to_like(glob: str, escape: str = "\\") -> str:
    """Translate a glob (``*`` any run, ``?`` one character) to a LIKE pattern
    with the given escape character; ``%``, ``_`` and the escape itself match
    literally."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append("%")
        elif ch == "?":
            out.append("_")
        elif ch in ("%", "_", escape):
            out.append(escape + ch)
        else:
            out.append(ch)
    return "".join(out)


def glob_match(column: Column, glob: str) -> Column:
    """True where the whole value matches the glob, case-sensitively."""
    return F.like(column, F.lit(glob_to_like(glob)), F.lit("\\"))
