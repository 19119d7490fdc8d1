"""Trips, typed telemetry and the daily report against plain Python. Hand-written rows are made up for the tests."""

import datetime as dt
import glob
import hashlib
import math
import os
import random
import re
from collections import defaultdict

import pytest

from fleetlake.operators import reports, trips
from fleetlake.plans import reports as jobs

WIDE = "rowkey string, base_info map<string,string>, collect_info map<string,string>, type map<string,string>"
HEAD = {i: hashlib.md5(str(i).encode()).hexdigest() for i in range(4)}


def number(text):
    return float(text) if text is not None and re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text) else None


def created(text):
    if text is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        return None
    try:
        return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S").replace(tzinfo=dt.timezone.utc)
    except ValueError:
        return None


def km(a, b):
    """Distance through the angle between two unit vectors."""
    def vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    chord = math.dist(vector(*a), vector(*b))
    return 2 * 6371 * math.asin(min(chord / 2, 1))


def expected_trips(rows, pause):
    by_vehicle = defaultdict(list)
    for rowkey, base, collect in rows:
        at = created(base.get("createAt"))
        if re.match(r"[0-9a-f]{32}_", rowkey) and at:
            by_vehicle[rowkey[:32]].append((at, rowkey, collect))
    out = {}
    for prefix, records in by_vehicle.items():
        records.sort(key=lambda r: r[:2])
        cuts = [0] + [i for i in range(1, len(records)) if (records[i][0] - records[i - 1][0]).total_seconds() > pause] + [len(records)]
        for a, b in zip(cuts, cuts[1:]):
            trip = records[a:b]
            places = [(number(c.get("lat")), number(c.get("lon"))) for _, _, c in trip]
            places = [p for p in places if None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180]
            speeds = [s for s in (number(c.get("speed")) for _, _, c in trip) if s is not None]
            out[prefix, trip[0][0]] = (trip[-1][0], b - a, sum(map(km, places, places[1:])), max(speeds, default=None))
    return out


def assert_trips(found, expected):
    utc = lambda t: t.astimezone(dt.timezone.utc)
    got = {(r.prefix, utc(r.started_at)): (utc(r.ended_at), r.records, r.distance_km, r.top_speed) for r in found.collect()}
    assert got.keys() == expected.keys()
    for key, (end, n, distance, speed) in expected.items():
        assert (got[key][0], got[key][1], got[key][3]) == (end, n, speed)
        assert got[key][2] == pytest.approx(distance, rel=1e-6, abs=1e-4)


def test_trips_of_the_stored_table(spark, sf001):
    wide = spark.read.parquet(f"{sf001}/telemetry_wide.parquet")
    rows = [(r.rowkey, r.base_info, r.collect_info) for r in wide.collect()]
    assert_trips(trips.vehicle_trips(wide), expected_trips(rows, 1800))


def test_trips_over_full_hours(spark):
    rng = random.Random(10)
    rows = []
    for vehicle in range(3):
        at = dt.datetime(2025, 3, 9, 22, 50)
        for i in range(400):
            # pauses of exactly the limit, just over it, of no time and of more than an hour
            at += dt.timedelta(seconds=rng.choice([0, 1, 60, 300, 1799, 1800, 1800, 1801, 3599, 3600] + [9000] * (i % 9 == 0)))
            place = {"lat": str(rng.uniform(-1, 1)), "lon": str(rng.uniform(179, 180.5)), "speed": rng.choice(["9999", "-", "12.5", "1e3"])}
            rows.append((f"{HEAD[vehicle]}_{i:04}", {"createAt": str(at)}, place if rng.random() < 0.7 else {"speed": None}))
    rows += [("no prefix", {"createAt": "2025-03-10 00:00:00"}, {}), (f"{HEAD[0]}_x", {"createAt": "2025-02-30 00:00:00"}, {})]
    wide = spark.createDataFrame([(*r, {}) for r in rows], WIDE).repartition(5)
    for pause in (1800, 0, 20_000):
        assert_trips(trips.vehicle_trips(wide, pause), expected_trips(rows, pause))
    assert trips.vehicle_trips(wide.limit(0)).count() == 0


@pytest.fixture()
def tables(spark, tmp_dir):
    """A folder with a few vehicles and records."""
    at = lambda day, clock: {"createAt": f"2025-03-{day} {clock}"}
    rows = [
        (f"{HEAD[1]}_1", at("01", "00:00:00") | {"name": " Alarm ", "imei": "8 "}, {"speed": "9999", "soc": "50", "mileage": "10.5"}),
        (f"{HEAD[1]}_2", at("01", "23:59:59") | {"name": "alarms"}, {"speed": "-", "soc": "NaN", "mileage": "12"}),
        (f"{HEAD[1]}_3", at("03", "05:00:00"), {"speed": "", "soc": " 7", "mileage": "-3."}),
        (f"{HEAD[2]}_1", {"createAt": "2025-3-1 00:00:00", "name": None}, {"speed": "1"}),
        (f"{HEAD[3]}_1", at("01", "01:00:00"), {"lat": "-0.5", "lon": "1e3"}),
    ]
    spark.createDataFrame([(*r, {}) for r in rows], WIDE).write.parquet(f"{tmp_dir}/telemetry_wide.parquet")
    spark.createDataFrame([(1, "one"), (2, None)], "id bigint, name string").write.parquet(f"{tmp_dir}/vehicle.parquet")
    return tmp_dir


def test_typed_table(spark, tables):
    out = f"{tables}/typed"
    got = {r.rowkey[:34].replace(r.rowkey[:32], str(list(HEAD.values()).index(r.rowkey[:32]))): r
           for r in jobs.telemetry_typed_table(spark, tables, out).collect()}
    assert len(got) == 5
    assert (got["1_1"].vehicle_id, got["1_1"].name, got["1_1"].imei, got["1_1"].speed, got["1_1"].mileage) == (1, " Alarm ", "8 ", 9999.0, 10.5)
    assert got["1_1"].created_at.astimezone(dt.timezone.utc) == dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    assert (got["1_2"].speed, got["1_2"].soc, got["1_3"].speed, got["1_3"].soc, got["1_3"].mileage) == (None,) * 5
    assert (got["2_1"].vehicle_id, got["2_1"].created_at, got["2_1"].speed) == (2, None, 1.0)
    assert (got["3_1"].vehicle_id, got["3_1"].lat, got["3_1"].lon) == (None, -0.5, None)
    assert {os.path.basename(f) for f in glob.glob(f"{out}/day=*")} == {"day=2025-03-01", "day=2025-03-03", "day=__HIVE_DEFAULT_PARTITION__"}


def test_daily_report_and_rerun_of_one_day(spark, tables):
    out = f"{tables}/report"
    got = {(r.id, r.day): tuple(r)[2:] for r in jobs.vehicle_daily_report(spark, tables, "2025-03-01", "2025-03-03", out).collect()}
    silent = (0, 0, None, None, None)
    assert got == {(1, "2025-03-01"): ("one", 2, 1, 9999.0, 50.0, 1.5), (1, "2025-03-02"): ("one", *silent),
                   (1, "2025-03-03"): ("one", 1, 0, None, None, None), **{(2, f"2025-03-0{d}"): (None, *silent) for d in (1, 2, 3)}}
    before = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/day=*/*.parquet")}
    again = jobs.vehicle_daily_report(spark, tables, "2025-03-02", "2025-03-02", out)
    assert {(r.id, r.day): tuple(r)[2:] for r in again.collect()} == got
    after = {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{out}/day=*/*.parquet")}
    assert {f for f in before if after.get(f) == before[f]} == {f for f in before if "day=2025-03-02" not in f}
    none = reports.daily_report(spark.read.parquet(f"{tables}/vehicle.parquet"), spark.read.parquet(f"{tables}/telemetry_wide.parquet"),
                                "2025-03-02", "2025-03-01")
    assert none.count() == 0
