"""Telemetry jobs over the wide table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import cells as cell_ops
from fleetlake.operators import telemetry as tel
from fleetlake.sources import tables
from fleetlake.sources.wide import (
    catalog_json, catalog_scan, cell_project, key_range, read_map_table, register_external_table,
    telemetry_catalog,
)
from fleetlake.functions.keys import day_range
from fleetlake.storage import new_run_dir

DEFAULT_ST = tel.DEFAULT_ST
DEFAULT_ET = tel.DEFAULT_ET
HOT_PREFIX = "c4ca4238a0b923820dcc509a6f75849b"  # md5 of vehicle id 1
MAP_TABLE = "telemetry_map"


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.TELEMETRY_WIDE)


# Well-formed createAt in DuckDB terms, shared by several reference queries.
_WELL_FORMED = (
    "(regexp_full_match(base_info['createAt'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
    " AND try_strptime(base_info['createAt'], '%Y-%m-%d %H:%M:%S') IS NOT NULL)"
)
_VEHICLE_PREFIX = "CASE WHEN regexp_matches(rowkey, '^[0-9a-f]{32}_') THEN substr(rowkey, 1, 32) END"


def catalog_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The wide table as flat string columns through the telemetry catalog."""
    return catalog_scan(_wide(spark, data_dir), catalog_json(telemetry_catalog()))


CATALOG_SCAN_SQL = """
SELECT rowkey, base_info['name'] AS name, base_info['createAt'] AS createAt, base_info['imei'] AS imei,
       base_info['taskId'] AS taskId, base_info['confId'] AS confId
FROM telemetry_wide
"""


def cell_project_job(spark: SparkSession, data_dir: str, family: str = "base_info",
                     qualifier: str = "createAt") -> DataFrame:
    """``rowkey`` and one ``family:qualifier`` cell of every row."""
    return cell_project(_wide(spark, data_dir), family, qualifier)


CELL_PROJECT_SQL = "SELECT rowkey, base_info['createAt'] AS value FROM telemetry_wide"


def telemetry_day_count(spark: SparkSession, data_dir: str, st: str = DEFAULT_ST, et: str = DEFAULT_ET) -> DataFrame:
    """How many telemetry records were created strictly between two times
    (text comparison, both ends excluded), read through the flat catalog."""
    return tel.time_range_count(_wide(spark, data_dir), st, et)


TELEMETRY_DAY_COUNT_SQL = """
SELECT count(*)::BIGINT AS n FROM telemetry_wide
WHERE base_info['createAt'] > '2025-03-10 00:00:00' AND base_info['createAt'] < '2025-03-11 00:00:00'
"""


def telemetry_day_count_sql(spark: SparkSession, data_dir: str, st: str = DEFAULT_ST, et: str = DEFAULT_ET,
                            table: str = MAP_TABLE) -> DataFrame:
    """The same count in SQL against the wide table registered by name; the
    bounds are bound parameters, never spliced into the statement."""
    register_external_table(spark, table, tables.table_path(data_dir, tables.TELEMETRY_WIDE))
    return spark.sql(
        "SELECT count(*) AS n FROM IDENTIFIER(:table) "
        "WHERE base_info['createAt'] > :st AND base_info['createAt'] < :et",
        args={"table": table, "st": st, "et": et},
    )


TELEMETRY_DAY_COUNT_SQL_SQL = TELEMETRY_DAY_COUNT_SQL


def map_table_read(spark: SparkSession, data_dir: str, table: str = MAP_TABLE) -> DataFrame:
    """The wide table registered by name over its files; ``rowkey`` plus the
    ``base_info`` map as ``value``."""
    register_external_table(spark, table, tables.table_path(data_dir, tables.TELEMETRY_WIDE))
    return read_map_table(spark, table, "base_info")


MAP_TABLE_READ_SQL = "SELECT rowkey, base_info AS value FROM telemetry_wide"


def time_range_rows(spark: SparkSession, data_dir: str, st: str = DEFAULT_ST, et: str = DEFAULT_ET) -> DataFrame:
    """Flat rows whose createAt lies strictly between two texts."""
    return tel.time_range_rows(_wide(spark, data_dir), st, et)


TIME_RANGE_ROWS_SQL = CATALOG_SCAN_SQL + """
WHERE base_info['createAt'] > '2025-03-10 00:00:00' AND base_info['createAt'] < '2025-03-11 00:00:00'
"""


def map_range_rows(spark: SparkSession, data_dir: str, qualifier: str = "createAt",
                   st: str = DEFAULT_ST, et: str = DEFAULT_ET) -> DataFrame:
    """Rows whose base_info entry for ``qualifier`` lies strictly between the bounds."""
    return tel.map_range_rows(_wide(spark, data_dir), qualifier, st, et)


MAP_RANGE_ROWS_SQL = """
SELECT rowkey, base_info['createAt'] AS value FROM telemetry_wide
WHERE base_info['createAt'] > '2025-03-10 00:00:00' AND base_info['createAt'] < '2025-03-11 00:00:00'
"""


def rowkey_range_scan(spark: SparkSession, data_dir: str, start: str = f"{HOT_PREFIX}_20250310",
                      stop: str = f"{HOT_PREFIX}_20250317") -> DataFrame:
    """Rows with ``start <= rowkey < stop``; bounds may be key prefixes."""
    return key_range(_wide(spark, data_dir), start, stop)


ROWKEY_RANGE_SCAN_SQL = f"""
SELECT rowkey, base_info, collect_info, type FROM telemetry_wide
WHERE rowkey >= '{HOT_PREFIX}_20250310' AND rowkey < '{HOT_PREFIX}_20250317'
"""


def vehicle_day_scan(spark: SparkSession, data_dir: str, prefix: str = HOT_PREFIX, day: str = "20250310") -> DataFrame:
    """createAt of every row of one vehicle on one day, found by key range."""
    start, stop = day_range(prefix, day)
    return cell_project(key_range(_wide(spark, data_dir), start, stop), "base_info", "createAt").withColumnRenamed(
        "value", "createAt")


VEHICLE_DAY_SCAN_SQL = f"""
SELECT rowkey, base_info['createAt'] AS createAt FROM telemetry_wide
WHERE rowkey >= '{HOT_PREFIX}_20250310' AND rowkey < '{HOT_PREFIX}_20250311'
"""


def rowkey_bound_count(spark: SparkSession, data_dir: str, bound: str = f"{HOT_PREFIX}_20250310") -> DataFrame:
    """Rows whose key sorts strictly below ``bound``."""
    return tel.key_bound_count(_wide(spark, data_dir), bound)


ROWKEY_BOUND_COUNT_SQL = f"SELECT count(*)::BIGINT AS n FROM telemetry_wide WHERE rowkey < '{HOT_PREFIX}_20250310'"


def rowkey_like_count(spark: SparkSession, data_dir: str, pattern: str = "%_20250310%") -> DataFrame:
    """Rows whose key matches a LIKE pattern (one day across all vehicles by default)."""
    return tel.key_like_count(_wide(spark, data_dir), pattern)


ROWKEY_LIKE_COUNT_SQL = "SELECT count(*)::BIGINT AS n FROM telemetry_wide WHERE rowkey LIKE '%_20250310%'"


def telemetry_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per calendar day of well-formed createAt."""
    return tel.daily_counts(_wide(spark, data_dir))


TELEMETRY_DAILY_COUNTS_SQL = f"""
SELECT substr(base_info['createAt'], 1, 10) AS day, count(*)::BIGINT AS n
FROM telemetry_wide WHERE {_WELL_FORMED} GROUP BY 1
"""


def telemetry_event_day_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per event name (as stored) and day."""
    return tel.event_day_counts(_wide(spark, data_dir))


TELEMETRY_EVENT_DAY_COUNTS_SQL = f"""
SELECT substr(base_info['createAt'], 1, 10) AS day, base_info['name'] AS name, count(*)::BIGINT AS n
FROM telemetry_wide WHERE {_WELL_FORMED} GROUP BY 1, 2
"""


def telemetry_task_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per (taskId, confId) as stored."""
    return tel.task_counts(_wide(spark, data_dir))


TELEMETRY_TASK_COUNTS_SQL = """
SELECT base_info['taskId'] AS taskId, base_info['confId'] AS confId, count(*)::BIGINT AS n
FROM telemetry_wide GROUP BY 1, 2
"""


def telemetry_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle key prefix: records and first/last well-formed createAt."""
    return tel.vehicle_counts(_wide(spark, data_dir))


TELEMETRY_VEHICLE_COUNTS_SQL = f"""
SELECT {_VEHICLE_PREFIX} AS prefix, count(*)::BIGINT AS n,
       min(CASE WHEN {_WELL_FORMED} THEN base_info['createAt'] END) AS first_at,
       max(CASE WHEN {_WELL_FORMED} THEN base_info['createAt'] END) AS last_at
FROM telemetry_wide WHERE {_VEHICLE_PREFIX} IS NOT NULL GROUP BY 1
"""


def telemetry_hourly_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per vehicle key prefix and hour of well-formed createAt."""
    return tel.hourly_vehicle_counts(_wide(spark, data_dir))


TELEMETRY_HOURLY_VEHICLE_COUNTS_SQL = f"""
SELECT {_VEHICLE_PREFIX} AS prefix, substr(base_info['createAt'], 1, 13) AS hour, count(*)::BIGINT AS n
FROM telemetry_wide WHERE {_VEHICLE_PREFIX} IS NOT NULL AND {_WELL_FORMED} GROUP BY 1, 2
"""


def telemetry_latest_per_vehicle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest record of every vehicle with its last reported position."""
    return tel.latest_per_vehicle(_wide(spark, data_dir))


TELEMETRY_LATEST_PER_VEHICLE_SQL = f"""
SELECT prefix, rowkey, createAt, lat, lon FROM (
  SELECT {_VEHICLE_PREFIX} AS prefix, rowkey, base_info['createAt'] AS createAt,
         collect_info['lat'] AS lat, collect_info['lon'] AS lon,
         row_number() OVER (PARTITION BY {_VEHICLE_PREFIX}
                            ORDER BY base_info['createAt'] DESC, rowkey DESC) AS rn
  FROM telemetry_wide WHERE {_VEHICLE_PREFIX} IS NOT NULL AND {_WELL_FORMED})
WHERE rn = 1
"""


def approx_daily_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct vehicles per day (HyperLogLog, about 1% error)."""
    return tel.approx_daily_vehicles(_wide(spark, data_dir))


def telemetry_rowkey_compose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected key head of each checkable row and whether the stored key
    starts with it."""
    return tel.rowkey_compose_check(_wide(spark, data_dir))


TELEMETRY_ROWKEY_COMPOSE_SQL = """
SELECT rowkey, composed, starts_with(rowkey, composed || '_') AS matches FROM (
  SELECT rowkey, substr(rowkey, 1, 32) || '_' || regexp_replace(base_info['createAt'], '[^0-9]', '', 'g')
         || '_' || base_info['taskId'] AS composed
  FROM telemetry_wide
  WHERE regexp_full_match(base_info['createAt'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND base_info['taskId'] IS NOT NULL)
"""


def telemetry_quarantine(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate every row: valid rows go to the validated table unchanged,
    failing rows with their reason to the quarantine table; returns the
    quarantined rows (see :func:`validated_rows`, :func:`quarantined_rows`).
    """
    out = out_dir or new_run_dir(spark, "telemetry_quarantine")
    wide = _wide(spark, data_dir)
    reason = tel.quarantine_reason(wide)
    wide.where(reason.isNull()).write.parquet(f"{out}/validated")
    wide.withColumn("reason", reason).where("reason IS NOT NULL").write.parquet(f"{out}/quarantine")
    return quarantined_rows(spark, out).select(
        "rowkey", "reason", F.col("base_info")["createAt"].alias("createAt"))


def validated_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The validated table written by :func:`telemetry_quarantine`: input rows unchanged."""
    return spark.read.parquet(f"{out_dir}/validated")


def quarantined_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table written by :func:`telemetry_quarantine`: failing rows with reason."""
    return spark.read.parquet(f"{out_dir}/quarantine")


TELEMETRY_QUARANTINE_SQL = f"""
SELECT rowkey, reason, base_info['createAt'] AS createAt FROM (
  SELECT rowkey, base_info,
    CASE WHEN NOT regexp_full_match(rowkey, '[0-9a-f]{{32}}_[0-9]{{14}}_[0-9]+_[0-9]+') THEN 'bad_rowkey'
         WHEN base_info['createAt'] IS NULL THEN 'no_createAt'
         WHEN NOT {_WELL_FORMED} THEN 'bad_createAt' END AS reason
  FROM telemetry_wide)
WHERE reason IS NOT NULL
"""


def telemetry_device_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose reported device does not lead to the vehicle of the key."""
    kv = tables.read_table(spark, data_dir, tables.KV_HASHES)
    return tel.device_mismatch(_wide(spark, data_dir), kv)


TELEMETRY_DEVICE_MISMATCH_SQL = """
WITH dev AS (SELECT key, value AS vehicle_id FROM kv_hashes WHERE starts_with(key, 'imei:') AND field = 'vehicle_id'),
t AS (SELECT w.rowkey, w.base_info['imei'] AS imei, d.vehicle_id
      FROM telemetry_wide w LEFT JOIN dev d ON d.key = 'imei:' || w.base_info['imei'])
SELECT rowkey, imei, vehicle_id,
  CASE WHEN imei IS NULL THEN 'no_imei' WHEN vehicle_id IS NULL THEN 'unknown_device'
       WHEN md5(vehicle_id) <> substr(rowkey, 1, 32) THEN 'other_vehicle' END AS reason
FROM t WHERE imei IS NULL OR vehicle_id IS NULL OR md5(vehicle_id) <> substr(rowkey, 1, 32)
"""


def qualifier_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which qualifiers each family really holds, how often, how long."""
    return cell_ops.qualifier_inventory(_wide(spark, data_dir))


QUALIFIER_INVENTORY_SQL = """
WITH e AS (
  SELECT 'base_info' AS cf, unnest(map_keys(base_info)) AS qualifier, unnest(map_values(base_info)) AS value FROM telemetry_wide
  UNION ALL SELECT 'collect_info', unnest(map_keys(collect_info)), unnest(map_values(collect_info)) FROM telemetry_wide
  UNION ALL SELECT 'type', unnest(map_keys(type)), unnest(map_values(type)) FROM telemetry_wide)
SELECT cf, qualifier, count(*)::BIGINT AS rows, count(*) FILTER (WHERE value IS NULL)::BIGINT AS nulls,
       count(*) FILTER (WHERE value = '')::BIGINT AS empties, max(length(value))::INTEGER AS max_len
FROM e GROUP BY 1, 2
"""


def wide_to_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per stored cell of the wide table."""
    return cell_ops.wide_to_cells(_wide(spark, data_dir))


WIDE_TO_CELLS_SQL = """
SELECT rowkey, 'base_info' AS cf, unnest(map_keys(base_info)) AS qualifier, unnest(map_values(base_info)) AS value FROM telemetry_wide
UNION ALL SELECT rowkey, 'collect_info', unnest(map_keys(collect_info)), unnest(map_values(collect_info)) FROM telemetry_wide
UNION ALL SELECT rowkey, 'type', unnest(map_keys(type)), unnest(map_values(type)) FROM telemetry_wide
"""


def telemetry_clock_drift(spark: SparkSession, data_dir: str, tolerance_s: int = 60) -> DataFrame:
    """Per vehicle: rows whose reported createAt drifts from the key time by
    more than ``tolerance_s`` seconds, and the largest drift."""
    return tel.clock_drift(_wide(spark, data_dir), tolerance_s)


TELEMETRY_CLOCK_DRIFT_SQL = f"""
WITH r AS (
  SELECT substr(rowkey, 1, 32) AS prefix,
         abs(epoch(try_strptime(base_info['createAt'], '%Y-%m-%d %H:%M:%S'))
             - epoch(try_strptime(substr(rowkey, 34, 14), '%Y%m%d%H%M%S')))::BIGINT AS d
  FROM telemetry_wide
  WHERE regexp_full_match(rowkey, '[0-9a-f]{{32}}_[0-9]{{14}}_[0-9]+_[0-9]+') AND {_WELL_FORMED}
    AND try_strptime(substr(rowkey, 34, 14), '%Y%m%d%H%M%S') IS NOT NULL)
SELECT prefix, count(*)::BIGINT AS checked, count(*) FILTER (WHERE d > 60)::BIGINT AS drifted,
       max(d)::BIGINT AS max_drift_s
FROM r GROUP BY prefix
"""
