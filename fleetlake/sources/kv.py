"""Key-value hashes stored as ``(key, field, value)`` rows.

A hash is the set of rows sharing a ``key``; ``(key, field)`` is unique. The
platform keeps three kinds: ``data`` (live parameters such as the payload
multiplier ``index``), ``gt:<group>_<topic>`` (next offset per partition) and
``imei:<n>`` (device records with ``vehicle_id``, ``name``, ``iccid``).
"""

from __future__ import annotations

import re
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.patterns import glob_match
from fleetlake.storage import exists

PARAM_KEY = "data"
PARAM_FIELD = "index"
DEVICE_PREFIX = "imei:"
DEVICE_GLOB = "imei:*"


def offsets_key(group: str, topic: str) -> str:
    """Hash key holding a consumer group's next offsets for one topic."""
    return f"{OFFSETS_PREFIX}{group}_{topic}"


def hash_read(kv: DataFrame, key: str) -> DataFrame:
    """All ``(field, value)`` pairs of one hash; an absent key gives no rows."""
    return kv.where(F.col("key") == F.lit(key)).select("field", "value")


def pattern_scan(kv: DataFrame, glob: str = DEVICE_GLOB) -> DataFrame:
    """Distinct hash keys matching a glob (``*``, ``?``; all else literal)."""
    return kv.where(glob_match(F.col("key"), glob)).select("key").distinct()


def device_vehicle(kv: DataFrame) -> DataFrame:
    """``(device_key, vehicle_id)`` of every device hash that has the field.

    ``device_key`` is the full hash key (``imei:<n>``); the value is kept
    exactly as stored. One row per device hash since fields are unique.
    """
    return kv.where(
        F.col("key").startswith(DEVICE_PREFIX) & (F.col("field") == F.lit("vehicle_id"))
    ).select(F.col("key").alias("device_key"), F.col("value").alias("vehicle_id"))


def read_int_param(kv: DataFrame, key: str = PARAM_KEY, field: str = PARAM_FIELD) -> int:
    """The integer parameter ``key/field``, read now.

    Fails when the field is missing, empty or not a 32-bit integer, so that a
    job never proceeds with a silently missing multiplier.
    """
    rows = kv.where((F.col("key") == F.lit(key)) & (F.col("field") == F.lit(field))).select("value").limit(2).collect()
    if not rows:
        raise ValueError(f"parameter {key}/{field} is missing")
    if len(rows) > 1:
        raise ValueError(f"parameter {key}/{field} is stored more than once")
    text = rows[0]["value"]
    if text is None or not re.fullmatch(r"[+-]?[0-9]+", text):
        raise ValueError(f"parameter {key}/{field} is not an integer: {text!r}")
    value = int(text)
    if not -(2**31) <= value < 2**31:
        raise ValueError(f"parameter {key}/{field} is out of the 32-bit range: {text!r}")
    return value


def offsets_load(kv: DataFrame, group: str, topic: str) -> DataFrame:
    """Typed start positions ``(topic, partition, next_offset)`` of one group.

    A field or value that is not an integer fails the job when evaluated; a
    missing hash gives no rows.
    """
    rows = hash_read(kv, offsets_key(group, topic))
    int_like = r"\A[+-]?[0-9]+\z"
    field_ok = F.coalesce(F.col("field").rlike(int_like), F.lit(False))
    value_ok = F.coalesce(F.col("value").rlike(int_like), F.lit(False))
    checked = F.when(
        field_ok & value_ok,
        F.struct(F.col("field").cast("int").alias("p"), F.col("value").cast("bigint").alias("o")),
    ).otherwise(
        F.raise_error(F.concat(F.lit("stored offset is not an integer: "),
                               F.coalesce(F.col("field"), F.lit("null")), F.lit("="),
                               F.coalesce(F.col("value"), F.lit("null"))))
        .cast("struct<p:int,o:bigint>")
    )
    return rows.select(checked.alias("c")).select(
        F.lit(topic).alias("topic"), F.col("c.p").alias("partition"), F.col("c.o").alias("next_offset")
    )


WRITES = "seq bigint, ts timestamp, key string, field string, value string, offsets boolean"
OFFSETS_PREFIX = "gt:"


class KvStore:
    """A key-value store: a snapshot, and a folder of Parquet files with the writes since.

    The last write to a field wins. Both are read anew on every call, so a
    long-running job sees changes without a restart. Every writer appends to a
    folder of its own, so jobs that share a store do not disturb each other.
    Offsets lie apart, as a stream commits them after every batch: looking up
    anything else does not open those files.
    ``current()``, written to a new folder, makes the snapshot of a new store.
    """

    def __init__(self, spark: SparkSession, snapshot_path: str, writes_path: str | None = None):
        self.spark = spark
        self.snapshot_path = snapshot_path
        self.writes_path = writes_path

    def current(self, key: str | None = None) -> DataFrame:
        """``key, field, value`` as of now; with ``key``, only that hash (the filter reaches the readers)."""
        columns = ["key", "field", "seq", "value"]
        rows = self.spark.read.parquet(self.snapshot_path).withColumn("seq", F.lit(0).cast("bigint")).select(*columns)
        if self.writes_path and exists(self.spark, self.writes_path):
            writes = self.spark.read.schema(WRITES).parquet(self.writes_path)
            if key is not None:
                writes = writes.where(F.col("offsets") == F.lit(key.startswith(OFFSETS_PREFIX)))
            rows = rows.union(writes.select(*columns))
        if key is not None:
            rows = rows.where(F.col("key") == F.lit(key))
        return rows.groupBy("key", "field").agg(F.max_by("value", "seq").alias("value"))

    def put(self, rows: DataFrame, writer: str) -> None:
        """Set the fields of ``rows`` (``key, field, value``), as of now. One writer makes one call at a time."""
        if not self.writes_path:
            raise RuntimeError("this store is read-only")
        seq = time.time_ns() // 1000
        (rows.select(F.lit(seq).cast("bigint").alias("seq"), F.current_timestamp().alias("ts"), "key", "field", "value",
                     F.coalesce(F.col("key").startswith(OFFSETS_PREFIX), F.lit(False)).alias("offsets"))
         .write.mode("append").partitionBy("offsets").parquet(f"{self.writes_path}/writer={writer}"))
