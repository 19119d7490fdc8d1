"""Region boundaries, assignment and the stored key-range layout."""

import bisect
import glob
import hashlib
import os
import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from fleetlake.operators import cells, regions as reg
from fleetlake.operators.ranking import with_positions


def brute_region(key, bounds):
    return sum(1 for b in bounds if b.encode() <= key.encode())


def scan_metric(df, name):
    """A figure of the only scan in an executed plan."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply(name).value()


def parts_read(df):
    return scan_metric(df, "numPartitions")


def test_region_edges(spark):
    df = spark.createDataFrame([(k,) for k in "abcde"], "rowkey string")
    got = {r.rowkey: r.region for r in reg.assign_region(df, ["b", "d"]).collect()}
    assert got == {"a": 0, "b": 1, "c": 1, "d": 2, "e": 2}
    none = {r.rowkey: r.region for r in reg.assign_region(df, []).collect()}
    assert set(none.values()) == {0}


def test_binary_search_matches_brute_force(spark):
    rnd = random.Random(11)
    alphabet = "0123456789abcdef_"
    for n in (1, 7, 9, 33, 257):
        bounds = sorted({"".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))) for _ in range(n)})
        keys = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(0, 8))) for _ in range(300)] + bounds
        df = spark.createDataFrame([(k,) for k in keys], "rowkey string")
        for r in reg.assign_region(df, bounds).collect():
            assert r.region == brute_region(r.rowkey, bounds), (r.rowkey, n)


def test_many_boundaries_match_bisect(spark):
    rnd = random.Random(5)
    bounds = sorted({f"{rnd.randrange(16**12):012x}" for _ in range(60_000)})
    keys = [f"{rnd.randrange(16**12):012x}" for _ in range(99_000)] + bounds[::50] + ["", "~"]
    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)] + [(None, -1)], "rowkey string, i int")
    got = {r.i: r.region for r in reg.assign_region(df, bounds).collect()}
    assert got == {-1: None, **{i: bisect.bisect_right(bounds, k) for i, k in enumerate(keys)}}


def test_positions_of_many_rows_with_another_column(spark):
    rnd = random.Random(6)
    keys = rnd.sample(range(10**9), 100_000)
    df = spark.createDataFrame([(f"{k:09d}", k) for k in keys], "k string, other int").repartition(7)
    got = {(r.k, r.other): r.pos for r in with_positions(df, ["k"]).collect()}
    assert got == {(f"{k:09d}", k): i for i, k in enumerate(sorted(keys))}


def test_name_prefixes_reach_the_reader(spark, tmp_dir):
    spark.createDataFrame([(1, "JMCH-1"), (2, None)], "id bigint, name string").write.parquet(f"{tmp_dir}/v")
    plan = reg.name_prefix_filter(spark.read.parquet(f"{tmp_dir}/v"))._jdf.queryExecution().executedPlan().toString()
    assert "StringStartsWith(name,CAMC0014)" in plan and "StringStartsWith(name,JMCH)" in plan


def test_split_keys_dedup_and_nulls(spark):
    v = spark.createDataFrame([(1, "CAMC0014-1"), (1, "JMCH-1"), (None, "JMCH-9"), (2, None), (3, " JMCH-3"),
                               (4, "jmch-4"), (5, "CAMC00140"), (6, "CAMC001")], "id bigint, name string")
    got = [tuple(r) for r in reg.split_keys(v).orderBy("pos").collect()]
    expected = sorted({hashlib.md5(b"1").hexdigest(), hashlib.md5(b"5").hexdigest()})
    assert got == [(i, b) for i, b in enumerate(expected)]
    empty = spark.createDataFrame([], "id bigint, name string")
    assert reg.split_keys(empty).count() == 0


def test_balanced_boundaries_small_n(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "b", "c"]], "rowkey string")
    got = [tuple(r) for r in reg.balanced_boundaries(df, 4).orderBy("pos").collect()]
    # N=3, r=4: ranks floor(i*3/4) = 0, 1, 2
    assert got == [(1, "a"), (2, "b"), (3, "c")]
    got2 = [tuple(r) for r in reg.balanced_boundaries(df.limit(1), 4).orderBy("pos").collect()]
    assert got2 == [(1, "a")]


def test_layout_write_sorted_snappy_and_pruned(spark, tmp_dir):
    rnd = random.Random(2)
    keys = [f"{rnd.randrange(16**6):06x}_{i}" for i in range(2000)]
    df = spark.createDataFrame([(k, {"q": k}) for k in keys], "rowkey string, base_info map<string,string>")
    bounds = list("48c")
    path = f"{tmp_dir}/layout"
    reg.write_region_layout(df.repartition(7), bounds, path)
    assert sorted(r.boundary for r in reg.load_boundaries(spark, path).collect()) == bounds
    files = glob.glob(f"{path}/part=*/*.parquet")
    assert files and all(".snappy." in os.path.basename(f) for f in files)
    for f in files:
        got = pq.read_table(f, columns=["rowkey"]).column(0).to_pylist()
        assert got == sorted(got)
        region = int(f.split("part=")[1].split("/")[0])
        assert all(brute_region(k, bounds) == region for k in got)
    back = reg.read_region_layout(spark, path)
    assert back.count() == len(keys) and back.select("rowkey").distinct().count() == len(keys)
    scan = reg.scan_layout_range(spark, path, "5", "7")
    assert sorted(r.rowkey for r in scan.collect()) == sorted(k for k in keys if "5" <= k < "7")
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "part" in plan
    # 4 is a boundary: a range that ends there does not reach its region
    assert parts_read(reg.scan_layout_range(spark, path, "1", "4")) == 1
    assert parts_read(reg.scan_layout_range(spark, path, "1", "40")) == 2


def test_region_row_counts_includes_empty_regions(spark):
    df = spark.createDataFrame([(k,) for k in ["a1", "a2", "c1"]], "rowkey string")
    got = {r.region: (r.n, r.first_key, r.last_key, r.share)
           for r in reg.region_row_counts(df, ["b", "c", "d"]).collect()}
    assert got == {0: (2, "a1", "a2", 2 / 3), 1: (0, None, None, 0.0), 2: (1, "c1", "c1", 1 / 3),
                   3: (0, None, None, 0.0)}


def test_layout_with_flat_copies_pushes_time_filter(spark, tmp_dir):
    from fleetlake.operators.telemetry import time_range_count
    from fleetlake.sources.wide import telemetry_catalog

    rows = [(f"{i:04x}_k", {"createAt": f"2025-03-{1 + i % 20:02d} 00:00:0{i % 10}", "name": "n"}, {}, {})
            for i in range(300)] + [("zz", {}, {}, {})]
    df = spark.createDataFrame(rows, "rowkey string, base_info map<string,string>, "
                                     "collect_info map<string,string>, type map<string,string>")
    path = f"{tmp_dir}/flat"
    reg.write_region_layout(df, list("48c"), path, flat_catalog=telemetry_catalog())
    stored = reg.read_region_layout(spark, path)
    st, et = "2025-03-10 00:00:00", "2025-03-12 00:00:00"
    q = time_range_count(stored, st, et)
    assert q.first().n == time_range_count(df, st, et).first().n
    plan = q._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThan(base_info__createAt," in plan
    assert "base_info:" not in plan.split("ReadSchema:")[1].split("\n")[0]


def test_layout_scan_without_upper_bound(spark, tmp_dir):
    keys = [f"{c}{i}" for c in "0123456789abcdef" for i in range(3)]
    df = spark.createDataFrame([(k,) for k in keys], "rowkey string")
    path = f"{tmp_dir}/open"
    reg.write_region_layout(df, list("48c"), path)
    got = sorted(r.rowkey for r in reg.scan_layout_range(spark, path, "b", None).collect())
    assert got == sorted(k for k in keys if k >= "b")
    assert reg.scan_layout_range(spark, path, "z", "a").count() == 0


def test_many_regions_share_few_folders(spark, tmp_dir):
    keys = [f"{i:05d}" for i in range(3000)]
    df = spark.createDataFrame([(k,) for k in keys], "rowkey string")
    bounds = spark.createDataFrame([(k,) for k in keys[1::2]], "boundary string")
    path = f"{tmp_dir}/many"
    reg.write_region_layout(df, bounds, path)
    assert len(glob.glob(f"{path}/part=*")) == 251  # 1,501 regions, six in a folder
    back = {r.rowkey: r.region for r in reg.read_region_layout(spark, path).collect()}
    assert back == {k: (i + 1) // 2 for i, k in enumerate(keys)}
    scan = reg.scan_layout_range(spark, path, "01200", "01230")
    assert parts_read(scan) <= 4 and sorted(r.rowkey for r in scan.collect()) == keys[1200:1230]


def test_layout_of_an_empty_table(spark, tmp_dir):
    df = spark.createDataFrame([], "rowkey string, base_info map<string,string>")
    reg.write_region_layout(df, ["5"], f"{tmp_dir}/none")
    back = reg.read_region_layout(spark, f"{tmp_dir}/none")
    assert back.count() == 0 and back.columns == ["rowkey", "base_info", "region", "part"]
    assert reg.scan_layout_range(spark, f"{tmp_dir}/none", "1", "9").count() == 0


CELLS = "rowkey string, cf string, qualifier string, value string, version bigint"
FAMILIES = "rowkey string, " + ", ".join(f"{f} map<string,string>" for f in ("base_info", "collect_info", "type", "info"))


def test_merge_touches_only_written_regions(spark, tmp_dir):
    rows = [(f"{c}{i}", {"a": "old", "n": None}, {}, {"t": "t"}, {}) for c in "159" for i in range(20)]
    wide = spark.createDataFrame(rows, FAMILIES)
    wide = wide.selectExpr("*", "CAST(map() AS map<string,bigint>) AS versions", "base_info['a'] AS base_info__a")
    writes = [("10", "base_info", "a", "new", 5), ("10", "base_info", "a", "late", 4), ("11", "info", "A", "", 1),
              ("1x", "info", "b", "x", 2), ("1x", "info", "b", "y", 2), ("12", "base_info", "n", "now", -7),
              ("13", "type", "t:u", "odd", 3), ("10", "info", "a", "same name", 1)]
    expected = {r[0]: [dict(m) for m in r[1:]] for r in rows} | {"1x": [{}, {}, {}, {"b": "y"}]}
    expected["10"][0]["a"], expected["10"][3]["a"] = "new", "same name"
    expected["11"][3]["A"], expected["12"][0]["n"], expected["13"][2]["t:u"] = "", "now", "odd"
    for case, merges in enumerate([[writes], [writes[::2], writes[1::2]], [[w] for w in reversed(writes)][:3] + [writes, writes]]):
        path = f"{tmp_dir}/merge{case}"
        reg.write_region_layout(wide, ["3", "7"], path)
        before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/part=*/*.parquet")}
        for merge in merges:
            reg.merge_cells_into_layout(spark, path, spark.createDataFrame(merge, CELLS))
        back = reg.read_region_layout(spark, path)
        assert {r.rowkey: [r.base_info, r.collect_info, r.type, r.info] for r in back.collect()} == expected
        assert {r.rowkey: r.base_info__a for r in back.collect()} == {k: v[0].get("a") for k, v in expected.items()}
        after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{path}/part=*/*.parquet")}
        assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "part=0" not in f}
        for f in set(after) - set(before):
            keys = pq.read_table(f, columns=["rowkey"]).column(0).to_pylist()
            assert ".snappy." in f and keys == sorted(keys)


def test_merge_moves_each_row_once(spark):
    old, new = {"a": "old"}, {"a": {"version": 1, "value": "new"}}
    kinds = [("twice", old, None, False), ("twice", {}, None, False), ("twice", None, new, True), ("added", None, new, True),
             ("kept", old, None, False), (None, old, None, False), (None, None, new, True)]
    rows = spark.createDataFrame([(0, *k) for k in kinds], "part int, rowkey string, info map<string,string>, "
                                 "w_info map<string,struct<version:bigint,value:string>>, written boolean")
    rows = rows.withColumn("versions", F.expr("CAST(NULL AS map<string,bigint>)"))
    merged = cells.merge_versions(rows.repartitionByRange("part", "rowkey"), ["part", "rowkey"], ["info"])
    assert sorted((str(r.rowkey), r.info["a"]) for r in merged.collect()) == [
        ("None", "new"), ("None", "old"), ("added", "new"), ("kept", "old"), ("twice", "new"), ("twice", "new")]
    assert [r.info for r in merged.where("rowkey = 'twice'").collect()] == [{"a": "new"}] * 2
    plan = merged.sortWithinPartitions("part", "rowkey")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and plan.count("Sort ") == 1 and "Join" not in plan


def test_merge_passes_rows_without_writes_through(spark):
    new = {"a": {"version": 2, "value": "new"}}
    stored = {"kept": ({"a": "old", "n": None, "": ""}, {"info:a": 3}), "empty": ({}, {}), "nulls": (None, None),
              "late": ({"a": "old"}, {"info:a": 3}), "hit": ({"b": "old"}, None)}
    rows = spark.createDataFrame(
        [(k, *v, None, False) for k, v in stored.items()] + [(k, None, None, new, True) for k in ("late", "hit")],
        "rowkey string, info map<string,string>, versions map<string,bigint>, "
        "w_info map<string,struct<version:bigint,value:string>>, written boolean")
    merged = cells.merge_versions(rows, ["rowkey"], ["info"])
    assert {r.rowkey: (r.info, r.versions) for r in merged.collect()} == {
        "kept": stored["kept"], "empty": ({}, {}), "nulls": ({}, {}), "late": stored["late"],
        "hit": ({"b": "old", "a": "new"}, {"info:a": 2})}
    plan = merged._jdf.queryExecution().executedPlan().toString()
    for column in ("info", "versions"):
        assert re.search(rf"CASE WHEN isnull\(w_info#\d+\) THEN coalesce\({column}#", plan), column


def test_regions_are_assigned_without_moving_the_table(spark):
    table = spark.range(3_000_000).select(F.hex("id").alias("rowkey"), "id")
    plan = reg.assign_region(table, ["5", "a"])._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


def test_lookup_reads_few_row_groups(spark, tmp_dir):
    df = spark.range(160_000).select(F.format_string("%06d", "id").alias("rowkey"), F.md5(F.col("id").cast("string")).alias("device"))
    keys = ["000007", "150000"]
    wanted = [hashlib.md5(str(int(k)).encode()).hexdigest() for k in keys]
    read = {}
    for lookup in (None, "device"):
        reg.write_region_layout(df, ["04", "08", "12"], f"{tmp_dir}/{lookup}", lookup=lookup)
        found = reg.lookup_layout(spark, f"{tmp_dir}/{lookup}", "device", [*wanted, wanted[0], "f" * 31])
        assert sorted(r.rowkey for r in found.collect()) == keys
        read[lookup] = scan_metric(found, "numOutputRows")
    assert read["device"] <= 80_000 < 160_000 == read[None]
    assert reg.lookup_layout(spark, f"{tmp_dir}/device", "device", []).count() == 0


def test_records_after_fittings(spark, tmp_dir):
    """Made-up fittings and telemetry; ids 1 and 2 are vehicles."""
    import datetime as dt

    from fleetlake.operators import fittings as fit

    head = {v: hashlib.md5(v.encode()).hexdigest() for v in ("1", "2", " 1")}
    utc = dt.timezone.utc
    at = lambda *a: dt.datetime(2025, 3, *a, tzinfo=utc)
    writes = [(1, at(10, 12), "imei:a", "vehicle_id", "1"), (1, at(10, 12), "imei:a", "vehicle_id", "1"),
              (2, at(10, 12, 0, 0, 500_000), "imei:b", "vehicle_id", "1"), (3, at(10, 12), "imei:c", "vehicle_id", " 1"),
              (4, at(30, 0), "imei:a", "vehicle_id", "2"), (5, at(10, 12), "imei:a", "name", "1"), (6, at(10, 12), "IMEI:a", "vehicle_id", "1")]
    telemetry = [("1", "20250310120000", "a"), ("1", "20250311115959", "a "), ("1", "20250311120000", "b"), ("1", "20250310115959", "a"),
                 ("1", "20250310250000", "a"), ("2", "20250330000000", None), ("2", "2025033", "a")]
    wide = spark.createDataFrame([(f"{head[v]}_{t}_1_{i}", {"imei": d}) for i, (v, t, d) in enumerate(telemetry)],
                                 "rowkey string, base_info map<string,string>")
    reg.write_region_layout(wide, sorted(head.values()) + ["0"], f"{tmp_dir}/fit")
    found = fit.device_fittings(spark.createDataFrame(writes, "seq bigint, ts timestamp, key string, field string, value string"))
    near = reg.scan_layout_parts(spark, f"{tmp_dir}/fit", fit.fitting_ranges(found, 24))
    got = {r.seq: (r.imei, r.vehicle_id, r.records, r.from_device) for r in fit.records_after_fitting(found, near, 24).collect()}
    assert got == {1: ("a", "1", 2, 1), 2: ("b", "1", 2, 1), 3: ("c", " 1", 0, 0), 4: ("a", "2", 1, 0)}
    one = reg.scan_layout_parts(spark, f"{tmp_dir}/fit", fit.fitting_ranges(found.where("seq = 4"), 24))
    assert {r.rowkey[:32] for r in one.collect()} == {head["2"]}
    assert reg.scan_layout_parts(spark, f"{tmp_dir}/fit", fit.fitting_ranges(found.limit(0), 24)).count() == 0
