"""Tokenizing lines the way a plain ``String.split(" ")`` on the JVM does."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def space_tokens(line: Column) -> Column:
    """Split a line at every U+0020 into an array of tokens.

    Inner and leading empty tokens are kept, trailing empty tokens are dropped
    (so a line made only of spaces gives no token), and an empty line gives one
    empty token. Tabs and other white space stay inside tokens. A null line
    gives null, which ``explode`` turns into no rows.
    """
    trimmed = F.rtrim(line)  # rtrim without a set removes only U+0020
    return (
        F.when(line == F.lit(""), F.array(F.lit("")))
        .when(trimmed == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )
