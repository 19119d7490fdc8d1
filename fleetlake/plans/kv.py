"""Key-value store jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import kv as kv_ops
from fleetlake.sources import kv as kvsrc
from fleetlake.sources import tables
from fleetlake.storage import new_run_dir


def _kv(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.KV_HASHES)


def kv_hash_read(spark: SparkSession, data_dir: str, key: str = kvsrc.PARAM_KEY) -> DataFrame:
    """All field-value pairs of one hash."""
    return kvsrc.hash_read(_kv(spark, data_dir), key)


KV_HASH_READ_SQL = "SELECT field, value FROM kv_hashes WHERE key = 'data'"


def kv_pattern_scan(spark: SparkSession, data_dir: str, glob: str = kvsrc.DEVICE_GLOB) -> DataFrame:
    """Hash keys matching a glob pattern."""
    return kvsrc.pattern_scan(_kv(spark, data_dir), glob)


KV_PATTERN_SCAN_SQL = "SELECT DISTINCT key FROM kv_hashes WHERE starts_with(key, 'imei:')"


def kv_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each hash folded into one map of its fields."""
    return kv_ops.hashes_to_maps(_kv(spark, data_dir))


KV_TO_MAP_SQL = "SELECT key, map_from_entries(list(struct_pack(k := field, v := value))) AS fields FROM kv_hashes GROUP BY key"


def kv_hash_upsert(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Apply the logged hash writes to the snapshot and write the result as a
    new snapshot (never over the one being read)."""
    writes = tables.read_table(spark, data_dir, tables.KV_WRITES)
    updated = kv_ops.apply_writes(_kv(spark, data_dir), writes)
    out = out_dir or new_run_dir(spark, "kv_snapshot")
    updated.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


KV_HASH_UPSERT_SQL = """
WITH w AS (SELECT key, field, arg_max(value, seq) AS value FROM kv_writes GROUP BY 1, 2)
SELECT key, field, coalesce(w.value, s.value) AS value
FROM kv_hashes s FULL OUTER JOIN w USING (key, field)
"""


def offset_commit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged offset commits with the value each replaced, flagging commits
    that moved a stored offset back (as after a replay)."""
    writes = tables.read_table(spark, data_dir, tables.KV_WRITES)
    return kv_ops.offset_commit_history(writes)


OFFSET_COMMIT_HISTORY_SQL = """
WITH w AS (SELECT DISTINCT key, field, seq, ts, value FROM kv_writes WHERE starts_with(key, 'gt:')),
p AS (SELECT *, lag(value) OVER (PARTITION BY key, field ORDER BY seq) AS previous FROM w)
SELECT key, field, seq, ts, value, previous,
       coalesce(try_cast(value AS BIGINT) < try_cast(previous AS BIGINT), false) AS moved_back
FROM p
"""


def device_vehicle_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which vehicle each device belonged to, and from when to when."""
    writes = tables.read_table(spark, data_dir, tables.KV_WRITES)
    periods = kv_ops.field_periods(_kv(spark, data_dir), writes, kvsrc.DEVICE_PREFIX, "vehicle_id")
    return periods.select(F.col("name").alias("imei"), "period", F.col("value").alias("vehicle_id"), "valid_from", "valid_to")


DEVICE_VEHICLE_HISTORY_SQL = """
WITH w AS (SELECT key, -1 AS seq, NULL::TIMESTAMP AS ts, value FROM kv_hashes WHERE starts_with(key, 'imei:') AND field = 'vehicle_id'
           UNION ALL SELECT DISTINCT key, seq, ts, value FROM kv_writes WHERE starts_with(key, 'imei:') AND field = 'vehicle_id'),
p AS (SELECT *, lag(value) OVER (PARTITION BY key ORDER BY seq) AS previous, row_number() OVER (PARTITION BY key ORDER BY seq) AS n FROM w),
c AS (SELECT * FROM p WHERE n = 1 OR value IS DISTINCT FROM previous)
SELECT substr(key, 6) AS imei, row_number() OVER (PARTITION BY key ORDER BY seq)::INTEGER AS period, value AS vehicle_id,
       ts AS valid_from, lead(ts) OVER (PARTITION BY key ORDER BY seq) AS valid_to
FROM c
"""
