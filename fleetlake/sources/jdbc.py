"""The relational vehicle registry, read in parallel id ranges over JDBC.

Spark splits ``[lower, upper]`` of the id column into ``num_partitions``
ranges, one query each; the first and last ranges are open-ended, so rows
outside the bounds are still read exactly once. Any failure of the database
fails the job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def id_bounds(spark: SparkSession, url: str, table: str, column: str, properties: Mapping[str, str]) -> tuple[int, int]:
    """Smallest and largest id, read with one small aggregate query."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    lo, hi = row[0], row[1]
    if lo is None:
        return 0, 0
    return int(lo), int(hi)


def read_registry_jdbc(
    spark: SparkSession,
    url: str,
    table: str = "vehicle",
    id_column: str = "id",
    num_partitions: int = 8,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """``vehicle`` rows as ``(id BIGINT, name STRING)`` read in id ranges."""
    props = dict(properties or {})
    lo, hi = id_bounds(spark, url, table, id_column, props)
    df = spark.read.jdbc(
        url, table, column=id_column, lowerBound=lo, upperBound=hi + 1,
        numPartitions=max(1, num_partitions), properties=props,
    )
    return df.select(F.col(id_column).cast("bigint").alias("id"), F.col("name").cast("string"))


def registry_as_text(vehicles: DataFrame) -> DataFrame:
    """Registry rows with ids as decimal text and names unchanged."""
    return vehicles.select(F.col("id").cast("string").alias("id"), F.col("name"))
