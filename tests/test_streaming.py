"""Streaming ingest and running aggregates on small logs built here.

All message contents below are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from fleetlake.operators import telemetry as tel
from fleetlake.operators import words
from fleetlake.sources.kv import KvStore
from fleetlake.streaming import running as run

KV = "key string, field string, value string"
T0 = dt.datetime(2025, 3, 10, 12, 0, 0)


def msg(partition, offset, value, topic="veh_readings", key=b"860000000000001"):
    v = None if value is None else bytearray(value if isinstance(value, bytes) else value.encode())
    return (bytearray(key) if key is not None else None, v, topic, partition, offset,
            T0 + dt.timedelta(seconds=offset), 0)


def make_store(spark, tmp_dir, rows):
    snap = f"{tmp_dir}/kv_snapshot"
    spark.createDataFrame(rows, KV).write.parquet(snap)
    return KvStore(spark, snap, f"{tmp_dir}/kv_writes")


def base_kv(index="3", offsets=(("0", "5"), ("1", "0"))):
    rows = [("gt:ingest_veh_readings", p, o) for p, o in offsets]
    if index is not None:
        rows.append(("data", "index", index))
    rows.append(("imei:860000000000001", "vehicle_id", "42"))
    return rows


def offsets_of(job):
    return {r.partition: r.next_offset for r in job.committed_offsets().collect()}


WIDE = "rowkey string, base_info map<string,string>, collect_info map<string,string>, type map<string,string>"


def test_running_daily_counts_equal_batch(spark, tmp_dir):
    rows = [(f"k{i}", {"createAt": f"2025-03-{1 + i % 5:02d} 0{i % 10}:00:00"}, {}, {}) for i in range(60)]
    rows += [("bad", {"createAt": "2025-02-30 00:00:00"}, {}, {}), ("none", {}, {}, {})]
    df = spark.createDataFrame(rows, WIDE)
    landing = f"{tmp_dir}/landing"
    for i in range(2):
        df.where(F.abs(F.hash("rowkey")) % 3 == i).write.parquet(f"{landing}/part{i}")
    agg = run.RunningAggregate(f"{tmp_dir}/job", ["day"], run.DAILY_COUNTS)
    agg.run_to_end(run.daily_counts_stream(run.wide_file_stream(spark, landing, df.schema, 1)))
    partial = df.where(F.abs(F.hash("rowkey")) % 3 < 2)
    assert {r.day: r.n for r in agg.current(spark).collect()} == {r.day: r.n for r in tel.daily_counts(partial).collect()}
    # more files arrive; a new query on the same checkpoint continues from the kept state
    df.where(F.abs(F.hash("rowkey")) % 3 == 2).write.parquet(f"{landing}/part2")
    agg.run_to_end(run.daily_counts_stream(run.wide_file_stream(spark, landing, df.schema, 1)))
    got = {r.day: r.n for r in agg.current(spark).collect()}
    assert got == {r.day: r.n for r in tel.daily_counts(df).collect()}


def test_running_word_counts_equal_batch(spark, tmp_dir):
    lines = ["a b a", "a  b", " x", "", "   ", "é é"] * 3
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    landing = f"{tmp_dir}/landing"
    df.repartition(3).write.option("lineSep", "\n").text(landing)
    agg = run.RunningAggregate(f"{tmp_dir}/job", ["word"], run.WORD_COUNTS)
    agg.run_to_end(run.word_counts_stream(run.line_stream(spark, landing, 1)))
    got = {r.word: r.n for r in agg.current(spark).collect()}
    assert got == {r.word: r.n for r in words.word_counts(df).collect()}


def test_running_cell_state_ignores_late_smaller_versions(spark, tmp_dir):
    schema = "rowkey string, cf string, qualifier string, value string, version bigint"
    landing = f"{tmp_dir}/landing"
    spark.createDataFrame([("r", "info", "a", "new", 5)], schema).write.parquet(f"{landing}/1")
    spark.createDataFrame([("r", "info", "a", "old", 1), ("r", "info", "b", "x", 1)], schema).write.parquet(
        f"{landing}/2")
    state = run.RunningCells(f"{tmp_dir}/job")
    stream = run.wide_file_stream(spark, landing, spark.createDataFrame([], schema).schema, 1)
    state.run_to_end(stream)
    got = {r.qualifier: (r.value, r.version) for r in state.current(spark).collect()}
    assert got == {"a": ("new", 5), "b": ("x", 1)}


def test_running_aggregate_survives_a_batch_without_changes(spark, tmp_dir):
    landing = f"{tmp_dir}/landing"
    df = spark.createDataFrame([("k1", {"createAt": "2025-03-10 01:00:00"}, {}, {})], WIDE)
    df.write.parquet(f"{landing}/a")
    spark.createDataFrame([("k2", {"createAt": "bad"}, {}, {})], WIDE).write.parquet(f"{landing}/b")
    agg = run.RunningAggregate(f"{tmp_dir}/job", ["day"], run.DAILY_COUNTS)
    agg.run_to_end(run.daily_counts_stream(run.wide_file_stream(spark, landing, df.schema, 1)))
    assert {r.day: r.n for r in agg.current(spark).collect()} == {"2025-03-10": 1}


def test_writers_share_a_store(spark, tmp_dir):
    store = make_store(spark, tmp_dir, [("data", "index", "3"), ("gt:a", "1", "1")])

    def put(key, field, value, writer):
        store.put(spark.createDataFrame([(key, field, value)], KV), writer)

    put("gt:a", "0", "5", "a")
    put("gt:b", "0", "7", "b")
    put("data", "index", "4", "operator")
    put("gt:a", "0", "10", "a")
    put("data", "index", "", "operator")
    expected = {("gt:a", "0"): "10", ("gt:a", "1"): "1", ("gt:b", "0"): "7", ("data", "index"): ""}
    assert {(r.key, r.field): r.value for r in store.current().collect()} == expected
    store.current().write.parquet(f"{tmp_dir}/next")  # the snapshot of a new store
    renewed = KvStore(spark, f"{tmp_dir}/next", f"{tmp_dir}/next_writes")
    assert {(r.key, r.field): r.value for r in renewed.current().collect()} == expected
    assert {r.value for r in renewed.current("gt:b").collect()} == {"7"}
