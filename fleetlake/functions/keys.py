"""Row keys of the wide table and of ingested messages.

Telemetry keys look like ``<md5 hex of vehicle id>_<yyyyMMddHHmmss>_<taskId>_<n>``,
so one vehicle over one period is one contiguous key range. Ingested messages
get a key that starts with the record time in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREFIX_LENGTH = 32
TELEMETRY_KEY_PATTERN = r"\A[0-9a-f]{32}_[0-9]{14}_[0-9]+_[0-9]+\z"
VEHICLE_PREFIX_PATTERN = r"\A[0-9a-f]{32}_"


def md5_hex(value: Column) -> Column:
    """Lower-case hex MD5 of the UTF-8 text of a value (numbers as decimal text)."""
    return F.md5(value.cast("string"))


def key_prefix(rowkey: Column) -> Column:
    """First 32 characters of a row key: the vehicle hash part."""
    return F.substring(rowkey, 1, PREFIX_LENGTH)


def vehicle_prefix(rowkey: Column) -> Column:
    """The vehicle hash of a row key that starts with 32 lower-case hex digits
    and ``_``; null for keys of any other shape."""
    return F.when(rowkey.rlike(VEHICLE_PREFIX_PATTERN), key_prefix(rowkey))


def is_telemetry_key(rowkey: Column) -> Column:
    """True for keys of the full telemetry layout."""
    return F.coalesce(rowkey.rlike(TELEMETRY_KEY_PATTERN), F.lit(False))


def telemetry_rowkey(vehicle_id: Column, created: Column, task_id: Column, seq: Column) -> Column:
    """Compose a telemetry key ``<md5(vehicle id)>_<yyyyMMddHHmmss>_<taskId>_<n>``.

    ``created`` is a timestamp (formatted in the session time zone); a null in
    any part makes the key null rather than a key with a part missing.
    """
    return F.concat(md5_hex(vehicle_id), F.lit("_"), F.date_format(created, "yyyyMMddHHmmss"), F.lit("_"),
                    task_id.cast("string"), F.lit("_"), seq.cast("string"))


def day_range(prefix: str, day: str) -> tuple[str, str]:
    """Start (inclusive) and stop (exclusive) keys of one vehicle on one day.

    ``day`` is ``yyyyMMdd``; the stop key uses the next calendar day.
    """
    import datetime as _dt

    start_day = _dt.datetime.strptime(day, "%Y%m%d").date()
    next_day = start_day + _dt.timedelta(days=1)
    return f"{prefix}_{start_day:%Y%m%d}", f"{prefix}_{next_day:%Y%m%d}"


def ingest_rowkey(timestamp: Column, topic: Column, partition: Column, offset: Column) -> Column:
    """Time-prefixed key of a consumed record, stable across replays.

    ``<epoch millis, 13 digits>_<topic>_<partition, 5 digits>_<offset, 19 digits>``:
    keys sort by record time, and record identity (topic, partition, offset)
    makes them unique, so a redelivered or replayed record maps to the same key.
    """
    return F.concat_ws(
        "_",
        F.lpad(epoch_millis(timestamp).cast("string"), 13, "0"),
        topic,
        F.lpad(partition.cast("string"), 5, "0"),
        F.lpad(offset.cast("string"), 19, "0"),
    )


def epoch_millis(timestamp: Column) -> Column:
    """Whole epoch milliseconds of a timestamp, truncated toward earlier."""
    return F.unix_millis(timestamp.cast("timestamp"))
