"""Key-value hashes: folding into maps and applying logged writes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SEQ_BUCKET_BITS = 20  # writes per sequence bucket: 2**20


def hashes_to_maps(kv: DataFrame) -> DataFrame:
    """One row per hash key with all its fields as a map (fields are unique
    per key, so no entry is lost; empty values stay empty strings)."""
    return kv.groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("field", "value"))).alias("fields"))


def latest_writes(writes: DataFrame) -> DataFrame:
    """The last write to each ``(key, field)``: greatest ``seq`` wins; a write
    logged twice (same seq) acts once."""
    last = writes.groupBy("key", "field").agg(F.max(F.struct("seq", "value")).alias("w"))
    return last.select("key", "field", F.col("w.value").alias("value"))


def apply_writes(snapshot: DataFrame, writes: DataFrame) -> DataFrame:
    """The snapshot with every logged write applied in ``seq`` order.

    Writes set fields and create hashes; nothing is removed and empty values
    are values. One shuffle join on the unique ``(key, field)``.
    """
    last = latest_writes(writes).withColumnRenamed("value", "w_value")
    joined = snapshot.select("key", "field", "value").join(last, ["key", "field"], "full_outer")
    return joined.select("key", "field", F.when(F.col("w_value").isNotNull(), F.col("w_value"))
                         .otherwise(F.col("value")).alias("value"))


def _with_previous(writes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``writes`` with ``previous``, the value of the write before it by ``seq``, and ``first``.

    The predecessor is found inside ``seq`` buckets, plus the last write of
    the preceding non-empty bucket, so no task holds a field's whole history.
    """
    keys = list(keys)
    w = writes.withColumn("b", F.shiftright(F.col("seq"), SEQ_BUCKET_BITS))
    inner = Window.partitionBy(*keys, "b").orderBy("seq")
    local = w.withColumn("prev_in", F.lag("value").over(inner)).withColumn("first_in", F.row_number().over(inner) == 1)
    last = w.groupBy(*keys, "b").agg(F.max(F.struct("seq", "value")).alias("last"))
    bw = Window.partitionBy(*keys).orderBy("b")
    carry = last.select(*keys, "b", F.lag(F.col("last.value")).over(bw).alias("prev_out"),
                        (F.row_number().over(bw) == 1).alias("first_b"))
    return (local.join(carry, [*keys, "b"])
            .withColumn("previous", F.when(F.col("first_in"), F.col("prev_out")).otherwise(F.col("prev_in")))
            .withColumn("first", F.col("first_in") & F.col("first_b")).select(*writes.columns, "previous", "first"))


def offset_commit_history(writes: DataFrame, key_prefix: str = "gt:") -> DataFrame:
    """Every logged commit to an offset hash with the value it replaced.

    Writes logged twice (same ``seq``) count once. ``previous`` is the value of
    the preceding write to the same ``(key, field)`` by ``seq`` (null for the
    first), and ``moved_back`` flags a commit whose offset is lower than it.
    """
    out = _with_previous(writes.where(F.col("key").startswith(key_prefix))
                         .select("key", "field", "seq", "ts", "value").distinct(), ["key", "field"])
    moved = F.coalesce(F.col("value").try_cast("bigint") < F.col("previous").try_cast("bigint"), F.lit(False))
    return out.select("key", "field", "seq", "ts", "value", "previous", moved.alias("moved_back"))


def field_periods(snapshot: DataFrame, writes: DataFrame, key_prefix: str, field: str) -> DataFrame:
    """The periods in which a field of the hashes kept one value: ``name, period, value, valid_from, valid_to``.

    ``name`` is the key without ``key_prefix``. The snapshot's value comes first
    and has no ``valid_from``; then the writes follow by ``seq``, whenever they
    were made. A write that repeats the value begins no period.
    """
    def history(rows: DataFrame, seq: Column, ts: Column) -> DataFrame:
        mine = F.col("key").startswith(key_prefix) & (F.col("field") == F.lit(field))
        return rows.where(mine).select("key", seq.cast("bigint").alias("seq"), ts.cast("timestamp").alias("ts"), "value")

    rows = history(snapshot, F.lit(-1), F.lit(None)).union(history(writes, F.col("seq"), F.col("ts")).distinct())
    changes = _with_previous(rows, ["key"]).where(F.col("first") | ~F.col("value").eqNullSafe(F.col("previous")))
    order = Window.partitionBy("key").orderBy("seq")
    return changes.select(
        F.substring("key", len(key_prefix) + 1, 1 << 30).alias("name"), F.row_number().over(order).alias("period"), "value",
        F.col("ts").alias("valid_from"), F.lead("ts").over(order).alias("valid_to"))


STRETCH_US = 3_600_000_000  # an hour


def values_in_force(snapshot: DataFrame, writes: DataFrame, key: str, field: str, first_us: int, last_us: int) -> DataFrame:
    """Which value of one field was in force when: ``stretch, begin, end, value``, in epoch microseconds.

    At any time that is the value with the greatest ``seq`` among the writes made
    until then, and the snapshot's without one. The intervals cover
    ``first_us`` to ``last_us`` without gaps and are cut at full hours
    (``stretch`` is the hour's number), so that a join can meet them by hour.
    """
    spark = writes.sparkSession
    mine = (F.col("key") == F.lit(key)) & (F.col("field") == F.lit(field))
    seq, at = F.col("seq"), F.unix_micros("ts").alias("at")
    stored = snapshot.where(mine).select(F.lit(-(2**63)).alias("seq"), F.lit(first_us).cast("bigint").alias("at"), "value")
    made = writes.where(mine).select(seq, at, "value").union(stored)
    latest = (made.groupBy(F.floor(F.col("at") / STRETCH_US).alias("stretch"), "at")
              .agg(F.max(F.struct("seq", "value")).alias("write")))
    so_far = Window.partitionBy("stretch").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    changes = latest.withColumn("write", F.max("write").over(so_far))

    # The write carried into each hour; one row an hour.
    hours = spark.range(first_us // STRETCH_US, last_us // STRETCH_US + 1).select(F.col("id").alias("stretch"))
    last = latest.groupBy("stretch").agg(F.max("write").alias("last"))
    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    carried = hours.join(last, "stretch", "full_outer").select("stretch", F.max("last").over(before).alias("carried"))

    begins = carried.select("stretch", (F.col("stretch") * STRETCH_US).alias("at"), F.lit(0).alias("kind"), F.col("carried").alias("write"))
    inside = changes.join(carried, "stretch").select("stretch", "at", F.lit(1).alias("kind"), F.greatest("write", "carried").alias("write"))
    following = Window.partitionBy("stretch").orderBy("at", "kind")
    return begins.union(inside).select(
        "stretch", F.col("at").alias("begin"),
        F.coalesce(F.lead("at").over(following), (F.col("stretch") + 1) * STRETCH_US).alias("end"), F.col("write.value").alias("value"))
