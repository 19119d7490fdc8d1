"""Jobs for analysts: typed telemetry, trips and the fleet's daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import reports, trips
from fleetlake.sources import tables
from fleetlake.storage import new_run_dir

_NUMBER = r"CASE WHEN regexp_full_match({0}, '-?[0-9]+(\.[0-9]+)?') THEN try_cast({0} AS DOUBLE) END"
# The well-formed creation time, else null.
_CREATED = (r"CASE WHEN regexp_full_match(base_info['createAt'], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
            "THEN try_strptime(base_info['createAt'], '%Y-%m-%d %H:%M:%S') END")


def _reading(name: str) -> str:
    return _NUMBER.format(f"collect_info['{name}']")


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.TELEMETRY_WIDE)


def telemetry_typed_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The wide table as a flat, typed table stored by day, read back without ``day``."""
    out = out_dir or new_run_dir(spark, "typed_telemetry")
    rows = reports.typed_telemetry(_wide(spark, data_dir), tables.read_table(spark, data_dir, tables.VEHICLE))
    reports.write_by_day(rows, out, "rowkey")
    return spark.read.schema(rows.schema).parquet(out).drop("day")


TELEMETRY_TYPED_TABLE_SQL = f"""
SELECT w.rowkey, v.id AS vehicle_id, w.base_info['name'] AS name, {_CREATED} AS created_at, w.base_info['imei'] AS imei,
       w.base_info['taskId'] AS taskId, w.base_info['confId'] AS confId,
       {", ".join(f"{_reading(name)} AS {name}" for name in reports.READINGS)}
FROM telemetry_wide w LEFT JOIN vehicle v ON md5(v.id::VARCHAR) = substr(w.rowkey, 1, 32)
"""


def vehicle_trips(spark: SparkSession, data_dir: str, pause_s: int = 1800) -> DataFrame:
    """Every vehicle's trips, cut at pauses of more than ``pause_s`` seconds."""
    return trips.vehicle_trips(_wide(spark, data_dir), pause_s)


def vehicle_daily_report(spark: SparkSession, data_dir: str, first: str = "2025-03-01", last: str = "2025-03-31",
                         out_dir: str | None = None) -> DataFrame:
    """The daily report from ``first`` to ``last`` (``yyyy-MM-dd``), stored by day.

    With the ``out_dir`` of an earlier run, its days in that period are replaced.
    """
    out = out_dir or new_run_dir(spark, "daily_report")
    rows = reports.daily_report(tables.read_table(spark, data_dir, tables.VEHICLE), _wide(spark, data_dir), first, last)
    reports.write_by_day(rows, out, "id")
    return spark.read.schema(rows.schema).parquet(out).select(*rows.columns)


VEHICLE_DAILY_REPORT_SQL = f"""
WITH w AS (SELECT substr(rowkey, 1, 32) AS h, strftime({_CREATED}, '%Y-%m-%d') AS day, lower(trim(base_info['name'], ' ')) = 'alarm' AS alarm,
                  {_reading("speed")} AS speed, {_reading("soc")} AS soc, {_reading("mileage")} AS mileage FROM telemetry_wide),
d AS (SELECT strftime(range, '%Y-%m-%d') AS day FROM range(TIMESTAMP '2025-03-01', TIMESTAMP '2025-04-01', INTERVAL 1 DAY))
SELECT v.id, d.day, v.name, count(w.h) AS records, count(w.h) FILTER (alarm) AS alarms, max(speed) AS top_speed,
       min(soc) AS lowest_soc, max(mileage) - min(mileage) AS driven
FROM vehicle v CROSS JOIN d LEFT JOIN w ON w.h = md5(v.id::VARCHAR) AND w.day = d.day
GROUP BY v.id, d.day, v.name
"""
