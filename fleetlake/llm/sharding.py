"""Balanced shards that keep equal texts together.

Longest processing time first: groups sorted by size, largest first, go to the
shard with the least bytes so far, found through a heap. The number of
distinct texts has no bound, so groups are first gathered by a hash of their
text into at most ``GROUPS`` groups; only those sizes reach the driver and only
their shards are broadcast. Equal texts share a hash and so a shard.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.storage import stored

GROUPS = 1 << 16


def least_loaded(sizes: Iterable[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """``(group, shard)`` for ``(group, size)`` rows, largest first, ties by group and by shard number."""
    loads = [(0, shard) for shard in range(shards)]
    placed = []
    for group, size in sorted(sizes, key=lambda g: (-g[1], g[0])):
        load, shard = loads[0]
        heapq.heapreplace(loads, (load + size, shard))
        placed.append((group, shard))
    return placed


def shard_documents(docs: DataFrame, shards: int = 16, groups: int = GROUPS) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id, text``).

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    ``slot`` numbers the rows of a shard from 0 without gaps. Repeated rows and
    rows without a key keep their own slot.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text).cast("bigint") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(groups)).cast("int").alias("group")), "shard_sizes")
    sizes = rows.groupBy("group").agg(F.sum("size").alias("size")).collect()  # at most `groups` rows
    placed = spark.createDataFrame(least_loaded(map(tuple, sizes), shards), "group int, shard int")

    # Slots: each shard is numbered in parts, whose first slots follow from the parts' counts.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = (rows.join(F.broadcast(placed), "group")
            .withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(parts)).cast("int")))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = (rows.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (rows.withColumn("index", F.row_number().over(inside))
            .join(F.broadcast(firsts), ["shard", "part"])  # at most shards x parts rows
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("index") - 1).alias("slot")))
