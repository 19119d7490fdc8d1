"""Message-log jobs: decoding, dedup, payloads, offsets and device lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.operators import devices as dev
from fleetlake.operators import messages as msg
from fleetlake.sources import kv as kvsrc
from fleetlake.sources import tables
from fleetlake.storage import new_run_dir

READINGS_TOPIC = msg.READINGS_TOPIC
INGEST_GROUP = "ingest"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.MESSAGE_LOG)


def _kv(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.KV_HASHES)


def _multiplier(spark: SparkSession, data_dir: str) -> int:
    return kvsrc.read_int_param(_kv(spark, data_dir))


def message_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys and values of every log row as text (invalid UTF-8 replaced)."""
    return msg.decoded(_log(spark, data_dir))


def message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record with its delivery count."""
    d = msg.dedup(_log(spark, data_dir))
    return d.select("topic", "partition", "offset", "key", "value", "timestamp", "timestampType", "deliveries")


MESSAGE_DEDUP_SQL = """
SELECT topic, "partition", "offset", key, value, "timestamp", timestampType, count(*)::INTEGER AS deliveries
FROM message_log GROUP BY ALL
"""


def message_rowkey(spark: SparkSession, data_dir: str) -> DataFrame:
    """A time-prefixed, replay-stable row key for every record."""
    return msg.with_rowkey(_log(spark, data_dir))


MESSAGE_ROWKEY_SQL = """
SELECT DISTINCT topic, "partition", "offset", (epoch_us("timestamp") // 1000)::BIGINT AS millis,
       lpad((epoch_us("timestamp") // 1000)::VARCHAR, 13, '0') || '_' || topic || '_'
         || lpad("partition"::VARCHAR, 5, '0') || '_' || lpad("offset"::VARCHAR, 19, '0') AS rowkey
FROM message_log
"""


def payload_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload parsed as a 32-bit integer and multiplied by the live
    parameter with 32-bit wrap."""
    return msg.payload_scale(_log(spark, data_dir), _multiplier(spark, data_dir))


def param_lookup_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every log row with the live multiplier (fails when it is missing)."""
    return dev.param_lookup(_log(spark, data_dir), _multiplier(spark, data_dir))


PARAM_LOOKUP_JOIN_SQL = """
SELECT topic, "partition", "offset", (SELECT value::INTEGER FROM kv_hashes WHERE key = 'data' AND field = 'index') AS m
FROM message_log
"""


def message_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records whose payload is not a valid 32-bit integer, with the reason."""
    return msg.rejects(_log(spark, data_dir))


def payload_reject_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many records per topic and partition fail payload parsing, by reason."""
    return msg.reject_summary(_log(spark, data_dir))


PAYLOAD_REJECT_SUMMARY_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", value FROM message_log),
t AS (SELECT topic, "partition", value, try(decode(value)) AS txt FROM r),
c AS (SELECT topic, "partition",
        CASE WHEN value IS NULL THEN 'null'
             WHEN txt IS NULL OR NOT regexp_full_match(txt, '[+-]?[0-9]+') THEN 'not_integer'
             WHEN length(coalesce(nullif(ltrim(regexp_replace(txt, '^[+-]', ''), '0'), ''), '0')) > 10 THEN 'overflow'
             WHEN (CASE WHEN starts_with(txt, '-') THEN -1 ELSE 1 END)
                  * coalesce(nullif(ltrim(regexp_replace(txt, '^[+-]', ''), '0'), ''), '0')::BIGINT
                  NOT BETWEEN -2147483648 AND 2147483647 THEN 'overflow'
        END AS reason FROM t)
SELECT topic, "partition", reason, count(*)::BIGINT AS n FROM c WHERE reason IS NOT NULL GROUP BY ALL
"""


def message_scale_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Backfill: every valid readings payload from the earliest offset, scaled
    into ``info:value`` cells; invalid payloads go to a quarantine folder.

    Both are written in one pass over the log, as ``rejected=false`` and
    ``rejected=true``.
    """
    out = out_dir or new_run_dir(spark, "scale_backfill")
    scaled = msg.scale_cells(_log(spark, data_dir), _multiplier(spark, data_dir))
    scaled = scaled.withColumn("rejected", F.col("reason").isNotNull())
    scaled.write.mode("errorifexists").partitionBy("rejected").parquet(out)
    cells = spark.read.schema(scaled.schema).parquet(out).where("NOT rejected")
    return cells.select("partition", "offset", "cf", "qualifier", "value", "version")


# Valid payload as a BIGINT, null when the payload is not a 32-bit integer.
_VALID_INT = """
CASE WHEN txt IS NOT NULL AND regexp_full_match(txt, '[+-]?[0-9]+')
      AND length(coalesce(nullif(ltrim(regexp_replace(txt, '^[+-]', ''), '0'), ''), '0')) <= 10
     THEN (CASE WHEN starts_with(txt, '-') THEN -1 ELSE 1 END)
          * coalesce(nullif(ltrim(regexp_replace(txt, '^[+-]', ''), '0'), ''), '0')::BIGINT END
"""
_WRAP = "((((iv * m) + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)"

MESSAGE_SCALE_CELLS_SQL = f"""
WITH r AS (SELECT DISTINCT "partition", "offset", value FROM message_log WHERE topic = 'veh_readings'),
p AS (SELECT value::BIGINT AS m FROM kv_hashes WHERE key = 'data' AND field = 'index'),
v AS (SELECT "partition", "offset", {_VALID_INT} AS iv FROM (SELECT *, try(decode(value)) AS txt FROM r))
SELECT "partition", "offset", 'info' AS cf, 'value' AS qualifier, {_WRAP}::VARCHAR AS value, "offset" AS version
FROM v, p WHERE iv BETWEEN -2147483648 AND 2147483647
"""


def until_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next offset to read for every topic partition in the log."""
    return msg.until_offsets(_log(spark, data_dir))


UNTIL_OFFSETS_SQL = 'SELECT topic, "partition", max("offset") + 1 AS next_offset FROM message_log GROUP BY 1, 2'


def offsets_load(spark: SparkSession, data_dir: str, group: str = INGEST_GROUP,
                 topic: str = READINGS_TOPIC) -> DataFrame:
    """Stored next offsets of a consumer group as typed start positions."""
    return kvsrc.offsets_load(_kv(spark, data_dir), group, topic)


OFFSETS_LOAD_SQL = """
SELECT 'veh_readings' AS topic, field::INTEGER AS "partition", value::BIGINT AS next_offset
FROM kv_hashes WHERE key = 'gt:ingest_veh_readings'
"""


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing offset runs inside each topic partition."""
    return msg.offset_gaps(_log(spark, data_dir))


OFFSET_GAPS_SQL = """
WITH o AS (SELECT DISTINCT topic, "partition", "offset" FROM message_log),
n AS (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt FROM o)
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt - 1 AS gap_end FROM n WHERE nxt > "offset" + 1
"""


def consumer_lag(spark: SparkSession, data_dir: str, group: str = INGEST_GROUP,
                 topic: str = READINGS_TOPIC) -> DataFrame:
    """Per readings partition: stored offset, end offset and uncommitted messages."""
    stored = kvsrc.offsets_load(_kv(spark, data_dir), group, topic)
    return msg.consumer_lag(_log(spark, data_dir), stored, topic)


CONSUMER_LAG_SQL = """
WITH o AS (SELECT DISTINCT "partition", "offset" FROM message_log WHERE topic = 'veh_readings'),
s AS (SELECT field::INTEGER AS "partition", value::BIGINT AS stored_offset FROM kv_hashes
      WHERE key = 'gt:ingest_veh_readings')
SELECT o."partition", any_value(s.stored_offset) AS stored_offset, max(o."offset") + 1 AS end_offset,
       count(*) FILTER (WHERE s.stored_offset IS NULL OR o."offset" >= s.stored_offset)::BIGINT AS lag
FROM o LEFT JOIN s USING ("partition") GROUP BY o."partition"
"""


def late_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records stamped earlier than a record with a lower offset, and by how much."""
    return msg.late_messages(_log(spark, data_dir))


LATE_MESSAGES_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM message_log),
p AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM r)
SELECT topic, "partition", "offset", "timestamp", (epoch_us(prior) - epoch_us("timestamp"))::BIGINT AS delay_us
FROM p WHERE "timestamp" < prior
"""


def message_hourly_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and payload bytes per topic, partition and UTC hour."""
    return msg.hourly_throughput(_log(spark, data_dir))


MESSAGE_HOURLY_THROUGHPUT_SQL = """
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", coalesce(octet_length(value), 0) AS len
           FROM message_log)
SELECT topic, "partition", make_timestamp((epoch_us("timestamp") // 3600000000) * 3600000000) AS hour,
       count(*)::BIGINT AS messages, sum(len)::BIGINT AS bytes
FROM r GROUP BY 1, 2, 3
"""


def device_first_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last record time and record count per device key."""
    return msg.first_last_seen(_log(spark, data_dir))


def approx_payload_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p90/p99 of valid readings payloads per partition."""
    return msg.payload_quantiles(_log(spark, data_dir))


def device_enrich_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its device's vehicle id and ``<vehicle_id>_<payload>``."""
    return dev.enrich(_log(spark, data_dir), _kv(spark, data_dir))


def device_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages per resolved vehicle id."""
    return dev.message_counts(_log(spark, data_dir), _kv(spark, data_dir))


def unknown_device_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per key whose device resolves to no vehicle id."""
    return dev.unknown_device_messages(_log(spark, data_dir), _kv(spark, data_dir))


def device_scaled_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per device key: valid and invalid readings and the total scaled payload."""
    return dev.scaled_totals(_log(spark, data_dir), _multiplier(spark, data_dir))


def device_registry_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every device hash with its vehicle and whether that vehicle is registered."""
    vehicles = tables.read_table(spark, data_dir, tables.VEHICLE)
    return dev.registry_join(_kv(spark, data_dir), vehicles)


DEVICE_REGISTRY_JOIN_SQL = """
WITH d AS (SELECT key, max(CASE WHEN field = 'vehicle_id' THEN value END) AS vehicle_id
           FROM kv_hashes WHERE starts_with(key, 'imei:') GROUP BY key)
SELECT substr(d.key, 6) AS imei, d.vehicle_id, (v.id IS NOT NULL) AS registered, v.name AS vehicle_name
FROM d LEFT JOIN vehicle v ON v.id::VARCHAR = d.vehicle_id
"""


def message_scale_asof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every readings record with the multiplier that was in force when it was made, and its payload times that."""
    return msg.scale_as_made(_log(spark, data_dir), _kv(spark, data_dir), tables.read_table(spark, data_dir, tables.KV_WRITES))


MESSAGE_SCALE_ASOF_SQL = f"""
WITH r AS (SELECT DISTINCT "partition" AS p, "offset" AS o, "timestamp" AS ts, try(decode(value)) AS txt
           FROM message_log WHERE topic = 'veh_readings'),
k AS (SELECT -1 AS seq, NULL::TIMESTAMP AS ts, value FROM kv_hashes WHERE key = 'data' AND field = 'index'
      UNION ALL SELECT seq, ts, value FROM kv_writes WHERE key = 'data' AND field = 'index'),
f AS (SELECT r.p, r.o, r.txt, arg_max(k.value, k.seq) AS mtxt
      FROM r LEFT JOIN k ON k.ts IS NULL OR k.ts <= r.ts GROUP BY r.p, r.o, r.txt),
v AS (SELECT p, o, txt, ({_VALID_INT.replace("txt", "mtxt")}) AS m, ({_VALID_INT}) AS iv FROM f),
c AS (SELECT p, o, CASE WHEN m BETWEEN -2147483648 AND 2147483647 THEN m END AS m,
             CASE WHEN iv BETWEEN -2147483648 AND 2147483647 THEN iv END AS iv FROM v)
SELECT p AS "partition", o AS "offset", m::INTEGER AS multiplier, {_WRAP}::VARCHAR AS value FROM c
"""
