"""Devices: resolving message keys through the ``imei:<n>`` hashes.

The device table has one row per device, so it is broadcast after its size is
checked. Counting questions aggregate messages per key first and join the
(much smaller) per-key result, so a device that sends a large share of all
messages never concentrates in one join task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.payload import decode_utf8
from fleetlake.operators.messages import READINGS_TOPIC, RECORD_KEY, with_payload
from fleetlake.sources.kv import DEVICE_PREFIX, device_vehicle


def _device_key(text_key):
    return F.concat(F.lit(DEVICE_PREFIX), text_key)


def enrich(log: DataFrame, kv: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every log row with its device's ``vehicle_id`` and ``<vehicle_id>_<payload>``.

    Null when the key is null, the device hash or its field is missing, or the
    payload is null. ``keep`` names further log columns to carry along.
    """
    rows = log.select(*RECORD_KEY, *keep, decode_utf8(F.col("key")).alias("k"),
                      decode_utf8(F.col("value")).alias("payload"))
    devices = device_vehicle(kv)
    joined = rows.join(devices, _device_key(F.col("k")) == F.col("device_key"), "left")
    return joined.select(*RECORD_KEY, *keep, "vehicle_id",
                         F.concat(F.col("vehicle_id"), F.lit("_"), F.col("payload")).alias("enriched"))


def _records_per_key(log: DataFrame) -> DataFrame:
    """``(k, n)``: distinct records per decoded key (null key its own group)."""
    recs = log.select(*RECORD_KEY, decode_utf8(F.col("key")).alias("k")).distinct()
    return recs.groupBy("k").agg(F.count(F.lit(1)).alias("n"))


def message_counts(log: DataFrame, kv: DataFrame) -> DataFrame:
    """Distinct records per resolved ``vehicle_id`` (messages without one are
    not counted)."""
    per_key = _records_per_key(log).where(F.col("k").isNotNull())
    devices = device_vehicle(kv)
    joined = per_key.join(devices, _device_key(F.col("k")) == F.col("device_key"))
    return joined.groupBy("vehicle_id").agg(F.sum("n").cast("bigint").alias("n"))


def unknown_device_messages(log: DataFrame, kv: DataFrame) -> DataFrame:
    """Distinct records per decoded key whose key resolves to no vehicle_id."""
    per_key = _records_per_key(log)
    devices = device_vehicle(kv)
    unknown = per_key.join(devices, _device_key(F.col("k")) == F.col("device_key"), "left_anti")
    return unknown.select(F.col("k").alias("key"), F.col("n").cast("bigint").alias("n"))


def registry_join(kv: DataFrame, vehicles: DataFrame) -> DataFrame:
    """Every device hash with its vehicle id, whether that id is registered,
    and the registered name."""
    devices = kv.where(F.col("key").startswith(DEVICE_PREFIX)).groupBy("key").agg(
        F.max(F.when(F.col("field") == F.lit("vehicle_id"), F.col("value"))).alias("vehicle_id"))
    reg = vehicles.select(F.col("id").cast("string").alias("vehicle_id"), F.col("name").alias("vehicle_name"),
                          F.lit(True).alias("registered"))
    joined = devices.join(reg, "vehicle_id", "left")
    return joined.select(
        F.substring(F.col("key"), len(DEVICE_PREFIX) + 1, 1 << 30).alias("imei"),
        "vehicle_id",
        F.coalesce(F.col("registered"), F.lit(False)).alias("registered"),
        "vehicle_name",
    )


def scaled_totals(log: DataFrame, multiplier: int, topic: str = READINGS_TOPIC) -> DataFrame:
    """Per decoded key of ``topic``: valid and invalid record counts and the
    sum of scaled payloads as 64-bit integers."""
    recs = (log.where(F.col("topic") == F.lit(topic))
            .select("partition", "offset", "key", "value").distinct())
    scored = with_payload(recs, multiplier).select(
        decode_utf8(F.col("key")).alias("key"), F.col("scaled").cast("bigint").alias("s"))
    return scored.groupBy("key").agg(
        F.count("s").alias("valid"),
        F.count(F.when(F.col("s").isNull(), 1)).alias("invalid"),
        F.coalesce(F.sum("s"), F.lit(0)).cast("bigint").alias("total"),
    )


def param_lookup(log: DataFrame, multiplier: int) -> DataFrame:
    """Every log row with the live multiplier ``m``."""
    return log.select(*RECORD_KEY, F.lit(multiplier).cast("int").alias("m"))
