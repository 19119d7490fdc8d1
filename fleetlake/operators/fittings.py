"""Devices fitted to vehicles, and the telemetry that should follow."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import timetext
from fleetlake.functions.keys import md5_hex, vehicle_prefix
from fleetlake.sources.kv import DEVICE_PREFIX


def device_fittings(writes: DataFrame) -> DataFrame:
    """``seq, imei, vehicle_id, fitted_at`` of every logged write of a device's vehicle; one logged twice counts once."""
    return (writes.where(F.col("key").startswith(DEVICE_PREFIX) & (F.col("field") == "vehicle_id"))
            .select("seq", F.substring("key", len(DEVICE_PREFIX) + 1, 1 << 30).alias("imei"),
                    F.col("value").alias("vehicle_id"), F.col("ts").alias("fitted_at")).distinct())


def fitting_ranges(fittings: DataFrame, hours: int) -> DataFrame:
    """The row-key range ``start, stop`` of each fitting's vehicle from the fitting on, for ``hours``."""
    def key(hours_on: int) -> Column:
        at = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.make_dt_interval(hours=F.lit(hours_on), secs=F.unix_micros("fitted_at") / F.lit(1e6))
        digits = F.regexp_replace(F.substring(at.cast("string"), 1, 19), "[^0-9]", "")
        return F.concat(md5_hex(F.col("vehicle_id")), F.lit("_"), digits)

    # Keys hold whole seconds; a key in the last, broken second sorts after the stop's digits.
    return fittings.select(key(0).alias("start"), F.concat(key(hours), F.lit("~")).alias("stop"))


def records_after_fitting(fittings: DataFrame, wide: DataFrame, hours: int) -> DataFrame:
    """``fittings`` with ``records``, the vehicle's rows within ``hours`` by the time in their keys, and ``from_device``.

    Fittings and rows meet by vehicle and by stretches of ``hours``, of which a
    fitting touches two. So a vehicle with many rows is spread over many tasks.
    Rows are counted per second and device before that.
    """
    span = hours * 3_600_000_000
    seconds = timetext.epoch_seconds(timetext.key_time(F.col("rowkey")))
    rows = (wide.select(vehicle_prefix(F.col("rowkey")).alias("vehicle"), (seconds * 1_000_000).alias("at"),
                        F.col("base_info")["imei"].alias("device"))
            .where("vehicle IS NOT NULL AND at IS NOT NULL").groupBy("vehicle", "at", "device").count()
            .withColumn("stretch", F.floor(F.col("at") / max(span, 1))))
    ranges = (fittings.withColumn("vehicle", md5_hex(F.col("vehicle_id"))).withColumn("begin", F.unix_micros("fitted_at"))
              .withColumn("stretch", F.explode(F.array(*[F.floor(F.col("begin") / max(span, 1)) + i for i in (0, 1)]))))
    inside = (F.col("at") >= F.col("begin")) & (F.col("at") < F.col("begin") + span)
    counts = (ranges.join(rows, ["vehicle", "stretch"]).where(inside).groupBy("seq")
              .agg(F.sum("count").alias("records"), F.sum(F.when(F.col("device") == F.col("imei"), F.col("count"))).alias("from_device")))
    return fittings.join(counts, "seq", "left").select(
        "seq", "imei", "vehicle_id", "fitted_at", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "from_device")])
