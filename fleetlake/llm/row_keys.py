"""A key for every row of a table whose ``doc_id`` may be missing or repeated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.storage import stored


def with_row_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` plus a key, different in every row and in the order of ``doc_id``, missing ones last; and the key's name.

    The key is ``doc_id`` itself if that is different in every row. Otherwise the
    rows are numbered and stored, so that each keeps its number.
    """
    name = "_row"
    while name in docs.columns:
        name += "_"
    if docs.groupBy("doc_id").count().where("doc_id IS NULL OR count > 1").isEmpty():
        return docs.withColumn(name, F.col("doc_id")), name
    ordered = docs.orderBy(F.col("doc_id").asc_nulls_last(), F.xxhash64("text"))
    return stored(ordered.withColumn(name, F.monotonically_increasing_id()), "row_keys"), name
