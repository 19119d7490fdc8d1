"""Telemetry, registry and message-log jobs against plain Python, on ordinary and on odd tables."""

import datetime as dt
import hashlib
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from fleetlake.plans import kv, messages, telemetry, vehicles
from tests.helpers import norm, rows

READINGS = "veh_readings"


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ddir(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def wide(ddir):
    return [{"rowkey": r["rowkey"], **{f: dict(r[f]) for f in ("base_info", "collect_info", "type")}} for r in table(ddir, "telemetry_wide")]


@pytest.fixture(scope="module")
def registry(ddir):
    return {r["id"]: r["name"] for r in table(ddir, "vehicle")}


@pytest.fixture(scope="module")
def hashes(ddir):
    out = defaultdict(dict)
    for r in table(ddir, "kv_hashes"):
        out[r["key"]][r["field"]] = r["value"]
    return out


@pytest.fixture(scope="module")
def log(ddir):
    """Distinct records by topic, partition and offset, and how often each was delivered."""
    raw = table(ddir, "message_log")
    place = lambda r: (r["topic"], r["partition"], r["offset"])
    return {place(r): r for r in raw}, Counter(map(place, raw))


def head(number):
    return hashlib.md5(str(number).encode()).hexdigest()


def created(row):
    """A well-formed creation time as text, else None."""
    text = row["base_info"].get("createAt")
    if text and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        try:
            dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
            return text
        except ValueError:
            pass
    return None


def prefix(row):
    return row["rowkey"][:32] if re.match(r"[0-9a-f]{32}_", row["rowkey"]) else None


def same(df, expected):
    """``expected`` rows as tuples, or a counter whose keys are followed by their counts."""
    if isinstance(expected, Counter):
        expected = [(*key, n) for key, n in expected.items()]
    assert rows(df) == Counter(tuple(map(norm, r)) for r in expected)


def test_counts_by_event_task_and_vehicle(spark, ddir, wide):
    timed = [(r, created(r)) for r in wide if created(r)]
    same(telemetry.telemetry_event_day_counts(spark, ddir), Counter((at[:10], r["base_info"].get("name")) for r, at in timed))
    same(telemetry.telemetry_task_counts(spark, ddir), Counter((r["base_info"].get("taskId"), r["base_info"].get("confId")) for r in wide))
    same(telemetry.telemetry_hourly_vehicle_counts(spark, ddir), Counter((prefix(r), at[:13]) for r, at in timed if prefix(r)))
    by_vehicle = defaultdict(list)
    for r in wide:
        if prefix(r):
            by_vehicle[prefix(r)].append(created(r))
    same(telemetry.telemetry_vehicle_counts(spark, ddir), [
        (p, len(ats), min(filter(None, ats), default=None), max(filter(None, ats), default=None)) for p, ats in by_vehicle.items()])


def test_latest_position_of_each_vehicle(spark, ddir, wide):
    latest = {}
    for r in wide:
        if prefix(r) and created(r):
            row = (created(r), r["rowkey"], r["collect_info"].get("lat"), r["collect_info"].get("lon"))
            latest[prefix(r)] = max(latest.get(prefix(r), row), row, key=lambda x: x[:2])
    same(telemetry.telemetry_latest_per_vehicle(spark, ddir), [(p, key, at, lat, lon) for p, (at, key, lat, lon) in latest.items()])


def test_composed_row_keys(spark, ddir, wide):
    expected = []
    for r in wide:
        at, task = r["base_info"].get("createAt"), r["base_info"].get("taskId")
        if task is not None and re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", at or ""):
            composed = f"{r['rowkey'][:32]}_{re.sub('[^0-9]', '', at)}_{task}"
            expected.append((r["rowkey"], composed, r["rowkey"].startswith(composed + "_")))
    same(telemetry.telemetry_rowkey_compose(spark, ddir), expected)
    assert {e[2] for e in expected} == {True, False}


def test_devices_of_other_vehicles(spark, ddir, wide, hashes):
    expected = []
    for r in wide:
        imei = r["base_info"].get("imei")
        vehicle = hashes[f"imei:{imei}"].get("vehicle_id") if imei is not None and f"imei:{imei}" in hashes else None
        reason = ("no_imei" if imei is None else "unknown_device" if vehicle is None
                  else "other_vehicle" if head(vehicle) != r["rowkey"][:32] else None)
        if reason:
            expected.append((r["rowkey"], imei, vehicle, reason))
    same(telemetry.telemetry_device_mismatch(spark, ddir), expected)


def test_cells_and_qualifiers(spark, ddir, wide):
    cells = [(r["rowkey"], f, q, v) for r in wide for f in ("base_info", "collect_info", "type") for q, v in r[f].items()]
    same(telemetry.wide_to_cells(spark, ddir), cells)
    values = defaultdict(list)
    for _, family, qualifier, value in cells:
        values[family, qualifier].append(value)
    same(telemetry.qualifier_inventory(spark, ddir), [
        (*k, len(v), v.count(None), v.count(""), max((len(x) for x in v if x is not None), default=None)) for k, v in values.items()])


def test_registry_and_its_telemetry(spark, ddir, wide, registry):
    sent = Counter(r["rowkey"][:32] for r in wide)
    same(vehicles.vehicle_registry_read(spark, ddir), [(str(i), n) for i, n in registry.items()])
    same(vehicles.vehicle_name_prefix_ci(spark, ddir), [(i,) for i, n in registry.items() if (n or "").lower().startswith(("camc0014", "jmch"))])
    same(vehicles.vehicle_telemetry_counts(spark, ddir), [(i, n, sent[head(i)]) for i, n in registry.items()])
    same(vehicles.vehicles_without_telemetry(spark, ddir), [(i, n) for i, n in registry.items() if head(i) not in sent])
    known = set(map(head, registry))
    same(vehicles.telemetry_unknown_vehicles(spark, ddir), [(p, n) for p, n in sent.items() if p not in known])


def test_hashes_and_registered_devices(spark, ddir, registry, hashes):
    for key in ("data", "gt:ingest_veh_readings", "Data", "none"):
        same(kv.kv_hash_read(spark, ddir, key), list(hashes[key].items()) if key in hashes else [])
    by_text = {str(i): n for i, n in registry.items()}
    same(messages.device_registry_join(spark, ddir), [
        (k[5:], f.get("vehicle_id"), f.get("vehicle_id") in by_text, by_text.get(f.get("vehicle_id"))) for k, f in hashes.items() if k.startswith("imei:")])


def test_distinct_records(spark, ddir, log):
    records, deliveries = log
    same(messages.message_dedup(spark, ddir), [
        (*place, r["key"], r["value"], r["timestamp"], r["timestampType"], deliveries[place]) for place, r in records.items()])
    throughput = defaultdict(lambda: [0, 0])
    for (topic, partition, _), r in records.items():
        entry = throughput[topic, partition, norm(r["timestamp"]).replace(minute=0, second=0, microsecond=0)]
        entry[0] += 1
        entry[1] += len(r["value"] or b"")
    found = messages.message_hourly_throughput(spark, ddir)
    same(found.selectExpr("topic", "partition", "unix_micros(hour) AS hour", "messages", "bytes"), [
        (t, p, int(hour.replace(tzinfo=dt.timezone.utc).timestamp()) * 1_000_000, n, size) for (t, p, hour), (n, size) in throughput.items()])


def test_offsets_gaps_and_lag(spark, ddir, log, hashes):
    offsets = defaultdict(list)
    for topic, partition, offset in sorted(log[0]):
        offsets[topic, partition].append(offset)
    same(messages.until_offsets(spark, ddir), [(*k, max(o) + 1) for k, o in offsets.items()])
    same(messages.offset_gaps(spark, ddir), [(*k, a + 1, b - 1) for k, o in offsets.items() for a, b in zip(o, o[1:]) if b > a + 1])
    stored = {int(f): int(v) for f, v in hashes["gt:ingest_veh_readings"].items()}
    same(messages.consumer_lag(spark, ddir), [
        (p, stored.get(p), max(o) + 1, sum(x >= stored.get(p, 0) for x in o)) for (t, p), o in offsets.items() if t == READINGS])


def test_late_records(spark, ddir, log):
    expected, latest = [], {}
    for (topic, partition, offset), r in sorted(log[0].items(), key=lambda item: item[0]):
        at, prior = norm(r["timestamp"]), latest.get((topic, partition))
        if prior and at < prior:
            expected.append((topic, partition, offset, (prior - at) // dt.timedelta(microseconds=1)))
        latest[topic, partition] = max(at, prior or at)
    same(messages.late_messages(spark, ddir).select("topic", "partition", "offset", "delay_us"), expected)
    assert expected


def test_multiplier_of_every_log_row(spark, ddir, log, hashes, tmp_dir):
    m = int(hashes["data"]["index"])
    same(messages.param_lookup_join(spark, ddir), [(*place, m) for place, n in log[1].items() for _ in range(n)])
    spark.read.parquet(f"{ddir}/message_log.parquet").limit(5).write.parquet(f"{tmp_dir}/message_log.parquet")
    for bad in ([], [("data", "index", "")], [("data", "index", "3.0")]):
        spark.createDataFrame(bad, "key string, field string, value string").write.mode("overwrite").parquet(f"{tmp_dir}/kv_hashes.parquet")
        with pytest.raises(ValueError):
            messages.param_lookup_join(spark, tmp_dir).collect()
