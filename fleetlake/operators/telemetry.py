"""Telemetry analytics over the wide table.

Every grouping here runs as a two-phase aggregation (partial results in each
task, then a shuffle of one row per group and task), so a vehicle that holds a
large share of the rows does not load one task. Counts and packed times use
hash aggregation; picking a whole latest row uses sort-based aggregation. Joins to the vehicle
registry happen after aggregation, on one row per key prefix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import timetext
from fleetlake.functions.keys import is_telemetry_key, key_prefix, md5_hex, vehicle_prefix
from fleetlake.sources.kv import DEVICE_PREFIX, device_vehicle
from fleetlake.sources.wide import cell, catalog_scan, telemetry_catalog

DEFAULT_ST = "2025-03-10 00:00:00"
DEFAULT_ET = "2025-03-11 00:00:00"


def created_at() -> Column:
    return cell("base_info", "createAt")


def text_between(value: Column, st: str, et: str) -> Column:
    """``st < value < et`` in code-point order; null never matches."""
    return (value > F.lit(st)) & (value < F.lit(et))


def time_range_rows(wide: DataFrame, st: str = DEFAULT_ST, et: str = DEFAULT_ET) -> DataFrame:
    """Flat telemetry rows whose createAt lies strictly between two texts."""
    flat = catalog_scan(wide, telemetry_catalog())
    return flat.where(text_between(F.col("createAt"), st, et))


def time_range_count(wide: DataFrame, st: str = DEFAULT_ST, et: str = DEFAULT_ET) -> DataFrame:
    """One row ``n``: rows whose createAt lies strictly between ``st`` and ``et``
    (0 when none, including ``st >= et``)."""
    return time_range_rows(wide, st, et).agg(F.count(F.lit(1)).alias("n"))


def map_range_rows(wide: DataFrame, qualifier: str = "createAt", st: str = DEFAULT_ST,
                   et: str = DEFAULT_ET, family: str = "base_info") -> DataFrame:
    """``(rowkey, value)`` for rows whose map entry lies strictly between the bounds."""
    value = cell(family, qualifier)
    return wide.where(text_between(value, st, et)).select("rowkey", value.alias("value"))


def key_bound_count(wide: DataFrame, bound: str) -> DataFrame:
    """One row ``n``: keys strictly below ``bound``."""
    return wide.where(F.col("rowkey") < F.lit(bound)).agg(F.count(F.lit(1)).alias("n"))


def key_like_count(wide: DataFrame, pattern: str) -> DataFrame:
    """One row ``n``: keys matching a LIKE pattern (no escape character)."""
    from fleetlake.functions.patterns import like_plain

    return wide.where(like_plain(F.col("rowkey"), pattern)).agg(F.count(F.lit(1)).alias("n"))


def daily_counts(wide: DataFrame) -> DataFrame:
    """``(day, n)`` over rows with a well-formed createAt."""
    day = timetext.day_of(created_at())
    return (wide.select(day.alias("day")).where(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("n")))


def event_day_counts(wide: DataFrame) -> DataFrame:
    """``(day, name, n)``; names exactly as stored, absent name is the null group."""
    day = timetext.day_of(created_at())
    return (wide.select(day.alias("day"), cell("base_info", "name").alias("name"))
            .where(F.col("day").isNotNull())
            .groupBy("day", "name").agg(F.count(F.lit(1)).alias("n")))


def task_counts(wide: DataFrame) -> DataFrame:
    """``(taskId, confId, n)``; absent or null entries form the null group."""
    return (wide.select(cell("base_info", "taskId").alias("taskId"), cell("base_info", "confId").alias("confId"))
            .groupBy("taskId", "confId").agg(F.count(F.lit(1)).alias("n")))


def vehicle_counts(wide: DataFrame) -> DataFrame:
    """Per vehicle prefix: rows and the first and last well-formed createAt.

    The times are aggregated as packed numbers so the aggregation stays in
    hash form; they are turned back into text at the end.
    """
    rows = wide.select(vehicle_prefix(F.col("rowkey")).alias("prefix"),
                       timetext.pack(created_at()).alias("t"))
    agg = (rows.where(F.col("prefix").isNotNull()).groupBy("prefix")
           .agg(F.count(F.lit(1)).alias("n"), F.min("t").alias("lo"), F.max("t").alias("hi")))
    return agg.select("prefix", "n", timetext.unpack(F.col("lo")).alias("first_at"),
                      timetext.unpack(F.col("hi")).alias("last_at"))


def hourly_vehicle_counts(wide: DataFrame) -> DataFrame:
    """``(prefix, hour, n)`` over rows with a vehicle prefix and well-formed createAt."""
    rows = wide.select(vehicle_prefix(F.col("rowkey")).alias("prefix"),
                       timetext.hour_of(created_at()).alias("hour"))
    return (rows.where(F.col("prefix").isNotNull() & F.col("hour").isNotNull())
            .groupBy("prefix", "hour").agg(F.count(F.lit(1)).alias("n")))


def latest_per_vehicle(wide: DataFrame) -> DataFrame:
    """Per vehicle prefix, the row with the greatest well-formed createAt (ties:
    greatest rowkey) with its reported position."""
    ca = created_at()
    rows = wide.select(
        vehicle_prefix(F.col("rowkey")).alias("prefix"),
        F.struct(ca.alias("createAt"), F.col("rowkey"),
                 cell("collect_info", "lat").alias("lat"),
                 cell("collect_info", "lon").alias("lon")).alias("r"),
        timetext.is_well_formed(ca).alias("ok"),
    ).where(F.col("prefix").isNotNull() & F.col("ok"))
    best = rows.groupBy("prefix").agg(F.max("r").alias("r"))
    return best.select("prefix", "r.rowkey", "r.createAt", "r.lat", "r.lon")


def approx_daily_vehicles(wide: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day of well-formed createAt, an estimate of distinct vehicles
    (HyperLogLog++, relative standard deviation ``rsd``)."""
    rows = wide.select(timetext.day_of(created_at()).alias("day"), key_prefix(F.col("rowkey")).alias("v"))
    return (rows.where(F.col("day").isNotNull()).groupBy("day")
            .agg(F.approx_count_distinct("v", rsd).cast("double").alias("vehicles")))


# ------------------------------------------------------------------ validation

def quarantine_reason(wide: DataFrame) -> Column:
    """First failing check: key layout, then presence, then shape of createAt."""
    ca = created_at()
    return (F.when(~is_telemetry_key(F.col("rowkey")), F.lit("bad_rowkey"))
            .when(ca.isNull(), F.lit("no_createAt"))
            .when(~timetext.is_well_formed(ca), F.lit("bad_createAt")))


def rowkey_compose_check(wide: DataFrame) -> DataFrame:
    """For rows with a strict createAt and a taskId: the expected key head
    ``<prefix>_<yyyyMMddHHmmss>_<taskId>`` and whether the stored key starts
    with it followed by ``_``."""
    ca = created_at()
    task = cell("base_info", "taskId")
    strict = F.coalesce(ca.rlike(timetext.TIME_TEXT_PATTERN), F.lit(False))
    composed = F.concat(key_prefix(F.col("rowkey")), F.lit("_"),
                        F.regexp_replace(ca, "[^0-9]", ""), F.lit("_"), task)
    rows = wide.where(strict & task.isNotNull()).select("rowkey", composed.alias("composed"))
    return rows.withColumn("matches", F.col("rowkey").startswith(F.concat(F.col("composed"), F.lit("_"))))


def device_mismatch(wide: DataFrame, kv: DataFrame) -> DataFrame:
    """Rows whose reported device does not lead to the vehicle of the key.

    ``no_imei`` (no device), ``unknown_device`` (no hash or no vehicle_id) or
    ``other_vehicle`` (the vehicle's id hash differs from the key prefix).
    """
    rows = wide.select("rowkey", cell("base_info", "imei").alias("imei"))
    devices = device_vehicle(kv)
    joined = rows.join(devices, F.concat(F.lit(DEVICE_PREFIX), F.col("imei")) == F.col("device_key"), "left")
    reason = (F.when(F.col("imei").isNull(), F.lit("no_imei"))
              .when(F.col("vehicle_id").isNull(), F.lit("unknown_device"))
              .when(md5_hex(F.col("vehicle_id")) != key_prefix(F.col("rowkey")), F.lit("other_vehicle")))
    return (joined.select("rowkey", "imei", "vehicle_id", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


# ------------------------------------------------------------------ registry

def prefix_counts(wide: DataFrame) -> DataFrame:
    """``(prefix, n)`` with prefix = first 32 characters of every key."""
    return (wide.select(key_prefix(F.col("rowkey")).alias("prefix"))
            .groupBy("prefix").agg(F.count(F.lit(1)).alias("n")))


def vehicle_telemetry_counts(vehicles: DataFrame, wide: DataFrame) -> DataFrame:
    """Every vehicle with its number of telemetry rows (0 when none)."""
    v = vehicles.select("id", "name", md5_hex(F.col("id")).alias("prefix"))
    counts = prefix_counts(wide)
    return (v.join(counts, "prefix", "left")
            .select("id", "name", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")))


def unknown_vehicle_counts(vehicles: DataFrame, wide: DataFrame) -> DataFrame:
    """Key prefixes that are no vehicle's id hash, with their row counts."""
    known = vehicles.select(md5_hex(F.col("id")).alias("prefix"))
    return prefix_counts(wide).join(known, "prefix", "left_anti")


def vehicles_without_telemetry(vehicles: DataFrame, wide: DataFrame) -> DataFrame:
    """Vehicles whose id hash starts no row key."""
    seen = wide.select(key_prefix(F.col("rowkey")).alias("prefix")).distinct()
    v = vehicles.select("id", "name", md5_hex(F.col("id")).alias("prefix"))
    return v.join(seen, "prefix", "left_anti").select("id", "name")


# ------------------------------------------------------------------ clocks

def clock_drift(wide: DataFrame, tolerance_s: int = 60) -> DataFrame:
    """Per vehicle prefix, how far reported times drift from key times.

    Over rows with a full telemetry key whose key time is a real time and a
    well-formed createAt: ``checked`` rows, ``drifted`` rows whose createAt
    differs from the key time by more than ``tolerance_s`` seconds, and the
    largest absolute difference ``max_drift_s``.
    """
    rows = wide.select(
        key_prefix(F.col("rowkey")).alias("prefix"), timetext.key_time(F.col("rowkey")).alias("kt"), created_at().alias("ca"),
        is_telemetry_key(F.col("rowkey")).alias("full_key"))
    ok = F.col("full_key") & timetext.is_well_formed(F.col("kt")) & timetext.is_well_formed(F.col("ca"))
    drift = F.abs(timetext.epoch_seconds(F.col("ca")) - timetext.epoch_seconds(F.col("kt")))
    checked = rows.where(ok).select("prefix", drift.alias("d"))
    return checked.groupBy("prefix").agg(
        F.count(F.lit(1)).alias("checked"),
        F.count(F.when(F.col("d") > F.lit(tolerance_s), 1)).alias("drifted"),
        F.max("d").alias("max_drift_s"),
    )
