"""Cell folding, wide-table merge and key-value upserts on hand-written rows."""

import pytest

from fleetlake.operators import cells as cell_ops
from fleetlake.operators import kv as kv_ops
from fleetlake.sources import kv as kvsrc
from fleetlake.sources.wide import catalog_scan, cell_project, key_range, telemetry_catalog

CELLS = "rowkey string, cf string, qualifier string, value string, version bigint"


def test_latest_version_wins_and_untouched_cells_stay(spark):
    c = spark.createDataFrame([("r", "info", "a", "1", 1), ("r", "info", "a", "2", 2), ("r", "info", "b", "9", 1),
                               ("r", "info", "a", "2", 2), ("r", "base_info", "CreateAt", "x", 5),
                               ("r", "base_info", "createAt", "y", 3), ("r", "info", "c", "", 1)], CELLS)
    got = {(r.cf, r.qualifier): (r.value, r.version) for r in cell_ops.fold_cells(c).collect()}
    assert got == {("info", "a"): ("2", 2), ("info", "b"): ("9", 1), ("base_info", "CreateAt"): ("x", 5),
                   ("base_info", "createAt"): ("y", 3), ("info", "c"): ("", 1)}


def test_conflicts(spark):
    c = spark.createDataFrame([("r", "info", "a", "x", 1), ("r", "info", "a", "y", 1), ("r", "info", "a", "x", 1),
                               ("r", "info", "b", "x", 1), ("r", "info", "b", "x", 1)], CELLS)
    got = [tuple(r) for r in cell_ops.write_conflicts(c).collect()]
    assert got == [("r", "info", "a", 1, ["x", "y"], 3)]


def test_merge_into_wide(spark):
    wide = spark.createDataFrame(
        [("r1", {"name": "n", "createAt": None}, {"speed": "1"}, {"e": "e"}), ("r2", {}, {}, {})],
        "rowkey string, base_info map<string,string>, collect_info map<string,string>, type map<string,string>")
    c = spark.createDataFrame([("r1", "base_info", "name", "m", 1), ("r1", "info", "value", "5", 1),
                               ("r3", "type", "t", "t", 1)], CELLS)
    merged = {r.rowkey: r for r in cell_ops.merge_cells_into_wide(wide, cell_ops.fold_cells(c)).collect()}
    assert merged["r1"].base_info == {"name": "m", "createAt": None}
    assert merged["r1"].collect_info == {"speed": "1"} and merged["r1"].info == {"value": "5"}
    assert merged["r2"].base_info == {} and merged["r2"].info == {}
    assert merged["r3"].type == {"t": "t"} and merged["r3"].base_info == {}


def test_catalog_projection_keeps_rows(spark):
    wide = spark.createDataFrame([("k1", {"name": " A ", "createAt": None}), ("k2", {"CreateAt": "x"})],
                                 "rowkey string, base_info map<string,string>")
    flat = {r.rowkey: r for r in catalog_scan(wide, telemetry_catalog()).collect()}
    assert flat["k1"].name == " A " and flat["k1"].createAt is None and flat["k2"].createAt is None
    assert cell_project(wide).count() == 2


def test_key_range_prefix_bounds(spark):
    h = "c4ca4238a0b923820dcc509a6f75849b"
    keys = [f"{h}_20240110", f"{h}_20240110235959_1_1", f"{h}_20240111", f"{h}_20240111000000_1_1"]
    wide = spark.createDataFrame([(k,) for k in keys], "rowkey string")
    got = sorted(r.rowkey for r in key_range(wide, f"{h}_20240110", f"{h}_20240111").collect())
    assert got == keys[:2]
    assert key_range(wide, f"{h}_20240111", "").count() == 2
    assert key_range(wide, "z", "a").count() == 0


def test_key_range_is_pushed_to_parquet(spark, sf0001):
    wide = spark.read.parquet(f"{sf0001}/telemetry_wide.parquet")
    plan = key_range(wide, "a", "b")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "GreaterThanOrEqual(rowkey,a)" in plan and "LessThan(rowkey,b)" in plan


KV = "key string, field string, value string"
WRITES = "seq bigint, ts timestamp, key string, field string, value string"


def test_upsert_keeps_untouched_fields(spark):
    import datetime as dt

    now = dt.datetime(2025, 3, 1)
    snap = spark.createDataFrame([("gt:g_t", "0", "5"), ("gt:g_t", "1", "7"), ("data", "index", "3")], KV)
    writes = spark.createDataFrame([(2, now, "gt:g_t", "0", "9"), (1, now, "gt:g_t", "0", "8"),
                                    (2, now, "gt:g_t", "0", "9"), (3, now, "imei:1", "vehicle_id", ""),
                                    (4, now, "data", "index", "4")], WRITES)
    got = {(r.key, r.field): r.value for r in kv_ops.apply_writes(snap, writes).collect()}
    assert got == {("gt:g_t", "0"): "9", ("gt:g_t", "1"): "7", ("data", "index"): "4", ("imei:1", "vehicle_id"): ""}


def test_parameter_must_be_an_integer(spark):
    for rows in ([("data", "other", "3")], [("data", "index", "")], [("data", "index", "x")],
                 [("data", "index", " 3")], [("data", "index", "99999999999")]):
        with pytest.raises(ValueError):
            kvsrc.read_int_param(spark.createDataFrame(rows, KV))
    assert kvsrc.read_int_param(spark.createDataFrame([("data", "index", "+4")], KV)) == 4


def test_offsets_load_rejects_garbage(spark):
    good = spark.createDataFrame([("gt:ingest_t", "0", "5")], KV)
    assert [tuple(r) for r in kvsrc.offsets_load(good, "ingest", "t").collect()] == [("t", 0, 5)]
    bad = spark.createDataFrame([("gt:ingest_t", "x", "5")], KV)
    with pytest.raises(Exception):
        kvsrc.offsets_load(bad, "ingest", "t").collect()
    assert kvsrc.offsets_load(good, "other", "t").count() == 0


def test_pattern_scan_literal_underscore(spark):
    kv = spark.createDataFrame([("a_b", "f", "v"), ("axb", "f", "v"), ("a_b", "g", "v")], KV)
    assert [r.key for r in kvsrc.pattern_scan(kv, "a_*").collect()] == ["a_b"]


def test_hashes_to_maps(spark):
    kv = spark.createDataFrame([("k", "a", ""), ("k", "b", "2"), ("j", "a", "1")], KV)
    got = {r.key: r.fields for r in kv_ops.hashes_to_maps(kv).collect()}
    assert got == {"k": {"a": "", "b": "2"}, "j": {"a": "1"}}


def test_offset_commit_history_across_buckets(spark):
    import datetime as dt

    now = dt.datetime(2025, 3, 1)
    big = 1 << 20
    writes = spark.createDataFrame([
        (1, now, "gt:g_t", "0", "10"), (1, now, "gt:g_t", "0", "10"), (big + 5, now, "gt:g_t", "0", "20"),
        (3 * big, now, "gt:g_t", "0", "15"), (3 * big + 1, now, "gt:g_t", "0", ""),
        (2, now, "gt:g_t", "1", "7"), (4, now, "imei:1", "vehicle_id", "3")], WRITES)
    got = {(r.field, r.seq): (r.previous, r.moved_back) for r in kv_ops.offset_commit_history(writes).collect()}
    assert got == {("0", 1): (None, False), ("0", big + 5): ("10", False), ("0", 3 * big): ("20", True),
                   ("0", 3 * big + 1): ("15", False), ("1", 2): (None, False)}
