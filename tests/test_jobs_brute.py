"""Jobs without reference SQL, checked against plain-Python versions."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fleetlake.plans import cells, messages, telemetry, text
from fleetlake.sources.text import write_lines
from tests.helpers import norm, rows

INT_RE = re.compile(r"[+-]?[0-9]+")


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def dec(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def parse(text):
    if text is None:
        return None, "null"
    if not INT_RE.fullmatch(text):
        return None, "not_integer"
    v = int(text)
    if -2**31 <= v < 2**31:
        return v, None
    return None, "overflow"


def wrap(x):
    return ((x + 2**31) % 2**32) - 2**31


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ddir(request, data_root):
    """Each check runs on the sf0.01 tables and on the odd-row copy."""
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def log(ddir):
    return table(ddir, "message_log")


@pytest.fixture(scope="module")
def kvrows(ddir):
    return table(ddir, "kv_hashes")


@pytest.fixture(scope="module")
def m(kvrows):
    return int(next(r["value"] for r in kvrows if r["key"] == "data" and r["field"] == "index"))


@pytest.fixture(scope="module")
def devices(kvrows):
    return {r["key"]: r["value"] for r in kvrows if r["key"].startswith("imei:") and r["field"] == "vehicle_id"}


def distinct(log):
    seen = {}
    for r in log:
        seen[(r["topic"], r["partition"], r["offset"])] = r
    return seen


def test_message_decode(spark, ddir, log):
    got = rows(messages.message_decode(spark, ddir))
    exp = Counter(norm((r["topic"], r["partition"], r["offset"], dec(r["key"]), dec(r["value"]))) for r in log)
    assert got == exp


def test_payload_scale(spark, ddir, log, m):
    got = rows(messages.payload_scale(spark, ddir))
    exp = Counter()
    for r in log:
        p = dec(r["value"])
        v, _ = parse(p)
        exp[norm((r["topic"], r["partition"], r["offset"], p, None if v is None else str(wrap(v * m))))] += 1
    assert got == exp


def test_message_rejects(spark, ddir, log):
    got = rows(messages.message_rejects(spark, ddir))
    exp = Counter()
    for k, r in distinct(log).items():
        p = dec(r["value"])
        _, reason = parse(p)
        if reason:
            exp[norm((*k, p, reason))] += 1
    assert got == exp


def test_message_rowkey(spark, ddir, log):
    out = messages.message_rowkey(spark, ddir).collect()
    recs = distinct(log)
    assert len(out) == len(recs)
    assert len({r.rowkey for r in out}) == len(out)
    for r in out:
        ts = recs[(r.topic, r.partition, r.offset)]["timestamp"]
        micros = (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(microseconds=1)
        assert r.millis == micros // 1000
        assert r.rowkey.startswith(f"{r.millis:013d}")
    again = {(r.topic, r.partition, r.offset): r.rowkey for r in messages.message_rowkey(spark, ddir).collect()}
    assert again == {(r.topic, r.partition, r.offset): r.rowkey for r in out}


def test_device_enrich_join(spark, ddir, log, devices):
    got = rows(messages.device_enrich_join(spark, ddir))
    exp = Counter()
    for r in log:
        k = dec(r["key"])
        vid = None if k is None else devices.get("imei:" + k)
        p = dec(r["value"])
        enriched = None if vid is None or p is None else f"{vid}_{p}"
        exp[norm((r["topic"], r["partition"], r["offset"], vid, enriched))] += 1
    assert got == exp


def test_device_counts(spark, ddir, log, devices):
    per_vehicle, unknown = Counter(), Counter()
    for r in distinct(log).values():
        k = dec(r["key"])
        vid = None if k is None else devices.get("imei:" + k)
        if vid is None:
            unknown[k] += 1
        else:
            per_vehicle[vid] += 1
    assert rows(messages.device_message_counts(spark, ddir)) == Counter(per_vehicle.items())
    assert rows(messages.unknown_device_messages(spark, ddir)) == Counter(unknown.items())


def test_device_scaled_totals(spark, ddir, log, m):
    acc = defaultdict(lambda: [0, 0, 0])
    for (topic, _, _), r in distinct(log).items():
        if topic != "veh_readings":
            continue
        v, _ = parse(dec(r["value"]))
        a = acc[dec(r["key"])]
        if v is None:
            a[1] += 1
        else:
            a[0] += 1
            a[2] += wrap(v * m)
    exp = Counter((k, *a) for k, a in acc.items())
    assert rows(messages.device_scaled_totals(spark, ddir)) == exp


def test_device_first_last_seen(spark, ddir, log):
    acc = {}
    for r in distinct(log).values():
        k = dec(r["key"])
        ts = r["timestamp"].astimezone(dt.timezone.utc).replace(tzinfo=None)
        lo, hi, n = acc.get(k, (ts, ts, 0))
        acc[k] = (min(lo, ts), max(hi, ts), n + 1)
    exp = Counter((k, *v) for k, v in acc.items())
    assert rows(messages.device_first_last_seen(spark, ddir)) == exp


def test_message_scale_cells(spark, ddir, log, m):
    exp = Counter()
    for (topic, p, o), r in distinct(log).items():
        v, _ = parse(dec(r["value"]))
        if topic == "veh_readings" and v is not None:
            exp[(p, o, "info", "value", str(wrap(v * m)), o)] += 1
    assert rows(messages.message_scale_cells(spark, ddir)) == exp


def fold(cell_rows):
    best = {}
    for r in cell_rows:
        k = (r["rowkey"], r["cf"], r["qualifier"])
        cand = (r["version"], r["value"])
        if k not in best or cand > best[k]:
            best[k] = cand
    return best


def test_cells_to_wide(spark, ddir):
    best = fold(table(ddir, "cell_writes"))
    wide = defaultdict(lambda: {f: {} for f in ("base_info", "collect_info", "type", "info")})
    for (rk, cf, q), (_, v) in best.items():
        wide[rk][cf][q] = v
    exp = Counter(norm((rk, fams["base_info"], fams["collect_info"], fams["type"], fams["info"]))
                  for rk, fams in wide.items())
    assert rows(cells.cells_to_wide(spark, ddir)) == exp


def test_wide_merge_cells(spark, ddir):
    best = fold(table(ddir, "cell_writes"))
    merged = {}
    for r in table(ddir, "telemetry_wide"):
        merged[r["rowkey"]] = {"base_info": dict(r["base_info"]), "collect_info": dict(r["collect_info"]),
                               "type": dict(r["type"]), "info": {}}
    for (rk, cf, q), (_, v) in best.items():
        merged.setdefault(rk, {f: {} for f in ("base_info", "collect_info", "type", "info")})[cf][q] = v
    exp = Counter(norm((rk, f["base_info"], f["collect_info"], f["type"], f["info"])) for rk, f in merged.items())
    assert rows(cells.wide_merge_cells(spark, ddir)) == exp


def python_tokens(line):
    parts = line.split(" ")
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and line != "":
        return []
    return parts


@pytest.fixture(scope="module")
def word_truth(ddir):
    c = Counter()
    for r in table(ddir, "text_lines"):
        if r["value"] is not None:
            c.update(python_tokens(r["value"]))
    return c


def test_line_tokens_and_word_count(spark, ddir, tmp_dir, word_truth):
    assert rows(text.line_tokens(spark, ddir)) == Counter({(w,): n for w, n in word_truth.items()})
    path = write_lines(spark.read.parquet(f"{ddir}/text_lines.parquet"), f"{tmp_dir}/lines")
    assert rows(text.text_word_count(spark, path)) == Counter(word_truth.items())


def test_top_words(spark, ddir, word_truth):
    order = sorted(word_truth.items(), key=lambda kv: (-kv[1], kv[0].encode("utf-8")))[:100]
    got = [tuple(r) for r in text.top_words(spark, ddir).orderBy("rank").collect()]
    assert got == [(i + 1, w, n) for i, (w, n) in enumerate(order)]


def test_approx_top_words_within_bounds(spark, ddir, word_truth):
    k = 20
    total = sum(word_truth.values())
    kth = sorted(word_truth.values(), reverse=True)[k - 1]
    got = {r.word: r.n for r in text.approx_top_words(spark, ddir, k).collect()}
    assert len(got) <= k
    for w, n in got.items():
        assert abs(n - word_truth[w]) <= 0.01 * total
        assert word_truth[w] >= kth - 0.02 * total
    for w, n in word_truth.items():
        if n > kth + 0.02 * total:
            assert w in got


WELL = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}")


def well_formed(s):
    if s is None or not WELL.fullmatch(s):
        return False
    try:
        dt.datetime.strptime(s, "%Y-%m-%d %H:%M:%S")
    except ValueError:
        return False
    return True


def test_approx_daily_vehicles_within_5_percent(spark, ddir):
    exact = defaultdict(set)
    for r in table(ddir, "telemetry_wide"):
        ca = dict(r["base_info"]).get("createAt")
        if well_formed(ca):
            exact[ca[:10]].add(r["rowkey"][:32])
    got = {r.day: r.vehicles for r in telemetry.approx_daily_vehicles(spark, ddir).collect()}
    assert set(got) == set(exact)
    for day, vs in exact.items():
        assert abs(got[day] - len(vs)) <= 0.05 * len(vs)


def test_approx_payload_quantiles_rank_error(spark, ddir, log):
    per = defaultdict(list)
    for (topic, p, _), r in distinct(log).items():
        v, _ = parse(dec(r["value"]))
        if topic == "veh_readings" and v is not None:
            per[p].append(v)
    got = {r.partition: r for r in messages.approx_payload_quantiles(spark, ddir).collect()}
    assert set(got) == set(per)
    for p, vals in per.items():
        vals.sort()
        n = len(vals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            value = got[p][col]
            assert value in vals
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == value]
            assert min(abs(rk - target) for rk in ranks) <= 0.01 * n + 1e-9


def test_map_table_read(spark, ddir):
    exp = Counter(norm((r["rowkey"], dict(r["base_info"]))) for r in table(ddir, "telemetry_wide"))
    assert rows(telemetry.map_table_read(spark, ddir)) == exp


def test_quarantine_splits_every_row_once(spark, ddir, tmp_dir):
    out = f"{tmp_dir}/q"
    quarantined = telemetry.telemetry_quarantine(spark, ddir, out_dir=out)
    valid = telemetry.validated_rows(spark, out)
    wide = spark.read.parquet(f"{ddir}/telemetry_wide.parquet")
    assert valid.columns == wide.columns
    assert rows(valid.unionByName(telemetry.quarantined_rows(spark, out).drop("reason"))) == rows(wide)
    assert quarantined.count() + valid.count() == wide.count()
