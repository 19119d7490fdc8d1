"""Tables for analysts, stored by day: typed telemetry and the fleet's daily report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions import timetext
from fleetlake.functions.keys import key_prefix, md5_hex
from fleetlake.functions.numbers import number
from fleetlake.operators.telemetry import created_at

READINGS = ("speed", "lat", "lon", "soc", "mileage", "voltage")


def typed_telemetry(wide: DataFrame, vehicles: DataFrame) -> DataFrame:
    """One flat row per record, with the registered vehicle, a UTC timestamp and numeric readings.

    What is missing or malformed is null. ``day`` is the day of ``created_at``.
    """
    info = F.col("base_info")
    known = vehicles.select(F.col("id").alias("vehicle_id"), md5_hex(F.col("id")).alias("prefix"))
    return wide.join(known, key_prefix(F.col("rowkey")) == F.col("prefix"), "left").select(
        "rowkey", "vehicle_id", info["name"].alias("name"),
        F.timestamp_seconds(timetext.epoch_seconds(created_at())).alias("created_at"),
        *[info[name].alias(name) for name in ("imei", "taskId", "confId")],
        *[number(F.col("collect_info")[name]).alias(name) for name in READINGS],
        timetext.day_of(created_at()).alias("day"))


def write_by_day(rows: DataFrame, path: str, order: str) -> None:
    """Write ``rows`` in one folder for each ``day``, one more for rows without, replacing the days that ``rows`` has.

    Range-partitioning spreads a large day over many tasks.
    """
    (rows.repartitionByRange("day", order).sortWithinPartitions("day", order).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def daily_report(vehicles: DataFrame, wide: DataFrame, first: str, last: str) -> DataFrame:
    """What every registered vehicle sent and how it was driven on every day from ``first`` to ``last``, silent days included.

    Records are summed up per vehicle and day before they meet the registry.
    """
    info = F.col("collect_info")
    speed, soc, mileage = (number(info[name]) for name in ("speed", "soc", "mileage"))
    alarm = F.lower(F.trim(F.col("base_info")["name"])) == "alarm"
    days = (wide.select(key_prefix(F.col("rowkey")).alias("prefix"), timetext.day_of(created_at()).alias("day"), alarm.alias("alarm"),
                        speed.alias("speed"), soc.alias("soc"), mileage.alias("mileage"))
            .where(F.col("day").between(first, last)).groupBy("prefix", "day")
            .agg(F.count("*").alias("records"), F.count_if(F.coalesce("alarm", F.lit(False))).alias("alarms"),
                 F.max("speed").alias("top_speed"), F.min("soc").alias("lowest_soc"),
                 (F.max("mileage") - F.min("mileage")).alias("driven")))
    period = F.when(F.lit(first <= last), F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date")).cast("array<string>"))
    due = vehicles.select("id", "name", md5_hex(F.col("id")).alias("prefix"), F.explode(period).alias("day"))
    return due.join(days, ["prefix", "day"], "left").select(
        "id", "day", "name", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("records", "alarms")], "top_speed", "lowest_soc", "driven")
