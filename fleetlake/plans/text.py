"""Text jobs: reading lines and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import words
from fleetlake.sources import tables
from fleetlake.sources.text import read_lines, write_lines
from fleetlake.storage import new_run_dir


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.TEXT_LINES)


def text_word_count(spark: SparkSession, text_path: str) -> DataFrame:
    """Occurrences of every space-separated token of a plain text file."""
    return words.word_counts(read_lines(spark, text_path))


def text_lines_read(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The stored lines written as a UTF-8 text file and read back, one row per line."""
    out = out_dir or new_run_dir(spark, "text_lines")
    write_lines(_lines(spark, data_dir), out)
    return read_lines(spark, out)


TEXT_LINES_READ_SQL = "SELECT value FROM text_lines"


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence of the stored lines."""
    return words.line_tokens(_lines(spark, data_dir))


def top_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Exact ``k`` most frequent tokens, ties by word."""
    return words.top_words(_lines(spark, data_dir), k)


def approx_top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Estimated ``k`` most frequent tokens from a frequent-items sketch."""
    return words.approx_top_words(_lines(spark, data_dir), k)


# Tokens of every line: split at each space, trailing empty tokens dropped,
# an empty line giving one empty token.
_TOKENS = r"""
SELECT unnest(CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                   ELSE string_split(rtrim(value, ' '), ' ') END) AS word
FROM text_lines WHERE value IS NOT NULL
"""
LINE_TOKENS_SQL = _TOKENS

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, word ASC))::INTEGER AS rank, word, n FROM (
  SELECT word, count(*)::BIGINT AS n FROM ({_TOKENS}) GROUP BY word ORDER BY n DESC, word ASC LIMIT 100)
"""
