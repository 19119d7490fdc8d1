"""Word counts over lines of text.

Tokens come from :func:`fleetlake.functions.text.space_tokens`; counting is
a two-phase hash aggregation. The exact top-k uses Spark's distributed
top-k (each task keeps its best k, the final merge sees k rows per task). The
approximate top-k uses a frequent-items sketch, merged across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.text import space_tokens


def line_tokens(lines: DataFrame, column: str = "value") -> DataFrame:
    """One ``word`` row per token occurrence."""
    return lines.select(F.explode(space_tokens(F.col(column))).alias("word"))


def word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """``(word, n)`` over all tokens of all lines."""
    return line_tokens(lines, column).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(lines: DataFrame, k: int = 100, column: str = "value") -> DataFrame:
    """The ``k`` most frequent words, ties by word in code-point order, ranked 1..k."""
    best = word_counts(lines, column).orderBy(F.col("n").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("n").desc(), F.col("word").asc()))
    return best.select(rank.cast("int").alias("rank"), "word", "n")


def approx_top_words(lines: DataFrame, k: int = 20, max_tracked: int = 10_000,
                     column: str = "value") -> DataFrame:
    """Estimated ``k`` most frequent words without counting every word.

    A frequent-items sketch with ``max_tracked`` counters per task is built
    over the tokens and merged; the estimate of each count is within about
    ``3.5 / max_tracked`` of the token total.
    """
    tokens = line_tokens(lines, column)
    sketch = tokens.agg(F.expr(f"approx_top_k(word, {int(k)}, {int(max_tracked)})").alias("top"))
    return (sketch.select(F.explode("top").alias("t"))
            .select(F.col("t.item").alias("word"), F.col("t.count").cast("double").alias("n")))
