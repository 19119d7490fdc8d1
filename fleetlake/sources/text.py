"""Plain text files: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` row per line of the text file(s) at ``path``.

    Lines keep their content exactly; the line terminator is not part of the
    value.
    """
    return spark.read.option("lineSep", "\n").text(path)


def write_lines(lines: DataFrame, path: str, column: str = "value") -> str:
    """Write one string column as UTF-8 text, one line per row (nulls skipped).

    Only ``\\n`` ends a line, so a value holding a carriage return keeps it.
    """
    (lines.select(F.col(column).alias("value")).where(F.col("value").isNotNull())
     .write.mode("errorifexists").option("lineSep", "\n").text(path))
    return path
