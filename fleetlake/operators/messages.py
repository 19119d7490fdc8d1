"""The message log: decoding, deduplication, payload scaling, offsets.

Records are identified by ``(topic, partition, offset)``; a redelivered record
is an identical copy. Per-partition sequence questions (gaps, lateness) are
answered inside fixed-size offset buckets plus a small per-bucket summary, so
no task ever holds a whole topic partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.functions.keys import epoch_millis, ingest_rowkey
from fleetlake.functions.payload import decode_utf8, parse_int32, scale_int32
from fleetlake.operators.kv import STRETCH_US, values_in_force
from fleetlake.sources.kv import PARAM_FIELD, PARAM_KEY

RECORD_KEY = ("topic", "partition", "offset")
READINGS_TOPIC = "veh_readings"
BUCKET_BITS = 20  # offsets per bucket: 2**20


def decoded(log: DataFrame) -> DataFrame:
    """``(topic, partition, offset, key, value)`` with key and value as text,
    invalid UTF-8 replaced by U+FFFD."""
    return log.select(*RECORD_KEY, decode_utf8(F.col("key")).alias("key"),
                      decode_utf8(F.col("value")).alias("value"))


def dedup(log: DataFrame) -> DataFrame:
    """One row per record with its delivery count.

    Copies are identical in every column, so grouping on all columns keeps one
    row per record in a single hash aggregation.
    """
    cols = [c for c in log.columns]
    return log.groupBy(*cols).agg(F.count(F.lit(1)).cast("int").alias("deliveries"))


def distinct_records(log: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct records, keeping only the needed columns.

    Copies of a record are identical in every column, so a plain ``distinct``
    over the record key plus any of its columns keeps exactly one row per
    record, as a hash aggregation with map-side combining.
    """
    cols = list(RECORD_KEY) + [c for c in (columns or []) if c not in RECORD_KEY]
    return log.select(*cols).distinct()


def with_rowkey(log: DataFrame) -> DataFrame:
    """Distinct records with ``millis`` and their time-prefixed ``rowkey``."""
    recs = distinct_records(log, ["timestamp"])
    return recs.select(*RECORD_KEY, epoch_millis(F.col("timestamp")).alias("millis"),
                       ingest_rowkey(F.col("timestamp"), F.col("topic"), F.col("partition"),
                                     F.col("offset")).alias("rowkey"))


def with_payload(log: DataFrame, multiplier: int) -> DataFrame:
    """Adds ``payload`` (decoded text), ``parsed`` (value, reason) and ``scaled``
    (decimal text of the wrapped product, null when invalid)."""
    payload = decode_utf8(F.col("value"))
    parsed = parse_int32(payload)
    return (log.withColumn("payload", payload).withColumn("parsed", parsed)
            .withColumn("scaled", scale_int32(F.col("parsed.value"), F.lit(multiplier)).cast("string")))


def payload_scale(log: DataFrame, multiplier: int) -> DataFrame:
    """Every log row with its payload text and scaled value."""
    return with_payload(log.select(*RECORD_KEY, "value"), multiplier).select(*RECORD_KEY, "payload", "scaled")


def rejects(log: DataFrame) -> DataFrame:
    """Distinct records whose payload is not a valid 32-bit integer, with reason."""
    recs = distinct_records(log, ["value"])
    payload = decode_utf8(F.col("value"))
    parsed = parse_int32(payload)
    return (recs.select(*RECORD_KEY, payload.alias("payload"), parsed["reason"].alias("reason"))
            .where(F.col("reason").isNotNull()))


def reject_summary(log: DataFrame) -> DataFrame:
    """Invalid payloads per (topic, partition, reason), each record once."""
    return rejects(log).groupBy("topic", "partition", "reason").agg(F.count(F.lit(1)).alias("n"))


def scale_cells(log: DataFrame, multiplier: int, topic: str = READINGS_TOPIC) -> DataFrame:
    """One row per record of ``topic``: its ``info:value`` cell with ``version = offset`` and a stable row key.

    ``value`` is null for an invalid ``payload``, whose ``reason`` tells why.
    """
    recs = distinct_records(log.where(F.col("topic") == F.lit(topic)), ["value", "timestamp"])
    scaled = with_payload(recs, multiplier)
    return scaled.select(
        "partition", "offset",
        ingest_rowkey(F.col("timestamp"), F.col("topic"), F.col("partition"), F.col("offset")).alias("rowkey"),
        F.lit("info").alias("cf"), F.lit("value").alias("qualifier"),
        F.col("scaled").alias("value"), F.col("offset").alias("version"), "payload", F.col("parsed.reason").alias("reason"),
    )


def until_offsets(log: DataFrame) -> DataFrame:
    """Next offset to read for every (topic, partition) present in the log."""
    return log.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("next_offset"))


def _bucketed(log: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct records clustered by (topic, partition, offset bucket).

    One shuffle serves both the deduplication and the per-bucket windows that
    follow, and a bucket holds at most ``2**BUCKET_BITS`` offsets however hot
    its partition is.
    """
    b = F.shiftright(F.col("offset"), BUCKET_BITS).alias("b")
    rows = log.select("topic", "partition", "offset", *columns, b)
    return rows.repartition("topic", "partition", "b").dropDuplicates(["topic", "partition", "b", "offset", *columns])


def offset_gaps(log: DataFrame) -> DataFrame:
    """Maximal runs of offsets missing between each partition's first and last.

    Neighbours are found inside offset buckets; the step from one non-empty
    bucket to the next is found on the per-bucket summary.
    """
    offs = _bucketed(log, [])
    inner_w = Window.partitionBy("topic", "partition", "b").orderBy("offset")
    inner = (offs.withColumn("nxt", F.lead("offset").over(inner_w))
             .where(F.col("nxt") > F.col("offset") + 1)
             .select("topic", "partition", (F.col("offset") + 1).alias("gap_start"),
                     (F.col("nxt") - 1).alias("gap_end")))
    buckets = offs.groupBy("topic", "partition", "b").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    bw = Window.partitionBy("topic", "partition").orderBy("b")
    across = (buckets.withColumn("next_lo", F.lead("lo").over(bw))
              .where(F.col("next_lo") > F.col("hi") + 1)
              .select("topic", "partition", (F.col("hi") + 1).alias("gap_start"),
                      (F.col("next_lo") - 1).alias("gap_end")))
    return inner.unionByName(across)


def late_messages(log: DataFrame) -> DataFrame:
    """Records stamped earlier than some record with a lower offset in the
    same partition, with the delay behind the latest such stamp in µs."""
    recs = _bucketed(log, ["timestamp"])
    inner_w = (Window.partitionBy("topic", "partition", "b").orderBy("offset")
               .rowsBetween(Window.unboundedPreceding, -1))
    local = recs.withColumn("prior_in", F.max("timestamp").over(inner_w))
    buckets = recs.groupBy("topic", "partition", "b").agg(F.max("timestamp").alias("bmax"))
    bw = Window.partitionBy("topic", "partition").orderBy("b").rowsBetween(Window.unboundedPreceding, -1)
    before = buckets.select("topic", "partition", "b", F.max("bmax").over(bw).alias("prior_out"))
    joined = local.join(before, ["topic", "partition", "b"])
    prior = F.greatest(F.col("prior_in"), F.col("prior_out"))
    return (joined.withColumn("prior", prior).where(F.col("timestamp") < F.col("prior"))
            .select(*RECORD_KEY, "timestamp",
                    (F.unix_micros(F.col("prior")) - F.unix_micros(F.col("timestamp"))).alias("delay_us")))


def utc_hour(time: Column) -> Column:
    """``time`` cut to the full UTC hour, whatever the session's time zone."""
    hour_us = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(time) / hour_us).cast("bigint") * hour_us)


def hourly_throughput(log: DataFrame) -> DataFrame:
    """Messages and payload bytes per (topic, partition, hour of record time)."""
    recs = log.select(*RECORD_KEY, utc_hour(F.col("timestamp")).alias("hour"),
                      F.coalesce(F.octet_length("value"), F.lit(0)).alias("len"))
    one = recs.groupBy(*RECORD_KEY, "hour").agg(F.max("len").alias("len"))
    return one.groupBy("topic", "partition", "hour").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("len").cast("bigint").alias("bytes"))


def first_last_seen(log: DataFrame) -> DataFrame:
    """Per decoded device key (null its own group): first and last record time
    and the number of distinct records."""
    recs = log.select(*RECORD_KEY, decode_utf8(F.col("key")).alias("key"), "timestamp")
    one = recs.groupBy(*RECORD_KEY, "key").agg(F.min("timestamp").alias("ts"))
    return one.groupBy("key").agg(F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
                                  F.count(F.lit(1)).alias("messages"))


def consumer_lag(log: DataFrame, stored: DataFrame, topic: str = READINGS_TOPIC) -> DataFrame:
    """Per partition of ``topic``: stored next offset, end offset and the
    number of distinct logged offsets not yet committed.

    ``stored`` is ``(partition, next_offset)``, one row per partition, and is
    broadcast after its size is checked.
    """
    offs = log.where(F.col("topic") == F.lit(topic)).select("partition", "offset").distinct()
    s = stored.select("partition", F.col("next_offset").alias("stored_offset"))
    joined = offs.join(s, "partition", "left")
    pending = F.col("stored_offset").isNull() | (F.col("offset") >= F.col("stored_offset"))
    return joined.groupBy("partition").agg(
        F.first("stored_offset", ignorenulls=True).alias("stored_offset"),
        (F.max("offset") + 1).alias("end_offset"),
        F.count(F.when(pending, 1)).alias("lag"),
    )


def payload_quantiles(log: DataFrame, topic: str = READINGS_TOPIC, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of valid payloads per partition of ``topic``
    (rank error at most ``1/accuracy`` of the partition's records; every value
    returned is an actual payload)."""
    recs = distinct_records(log.where(F.col("topic") == F.lit(topic)), ["value"])
    vals = recs.select("partition", parse_int32(decode_utf8(F.col("value")))["value"].alias("v"))
    q = (vals.where(F.col("v").isNotNull()).groupBy("partition")
         .agg(F.percentile_approx("v", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return q.select("partition", F.col("q")[0].cast("bigint").alias("p50"),
                    F.col("q")[1].cast("bigint").alias("p90"), F.col("q")[2].cast("bigint").alias("p99"))


def scale_as_made(log: DataFrame, snapshot: DataFrame, writes: DataFrame, topic: str = READINGS_TOPIC,
                  key: str = PARAM_KEY, field: str = PARAM_FIELD) -> DataFrame:
    """``partition, offset, multiplier, value`` of every record of ``topic``, scaled by the multiplier of its time.

    The multiplier's values and the times that they were in force come from the
    hash ``snapshot`` and its later ``writes``. Records meet them by hour, so
    the log itself is neither sorted nor held together.
    """
    recs = distinct_records(log.where(F.col("topic") == F.lit(topic)), ["timestamp", "value"])
    recs = recs.withColumn("at", F.unix_micros("timestamp"))
    span = log.where(F.col("topic") == F.lit(topic)).agg(F.min(F.unix_micros("timestamp")), F.max(F.unix_micros("timestamp"))).first()
    known = (values_in_force(snapshot, writes, key, field, span[0] or 0, span[1] or 0)
             .select("stretch", "begin", "end", parse_int32(F.col("value"))["value"].alias("multiplier")))
    in_force = (F.col("at") >= F.col("begin")) & (F.col("at") < F.col("end"))
    recs = recs.withColumn("hour", F.floor(F.col("at") / STRETCH_US))
    found = recs.join(known, (F.col("hour") == F.col("stretch")) & in_force, "left")
    payload = parse_int32(decode_utf8(F.col("value")))["value"]
    return found.select("partition", "offset", F.col("multiplier").cast("int").alias("multiplier"),
                        scale_int32(payload, F.col("multiplier")).cast("string").alias("value"))
