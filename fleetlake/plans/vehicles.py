"""Vehicle registry jobs: key hashes, name selection, region boundaries,
pre-split layout and registry-to-telemetry matching."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.functions.keys import md5_hex
from fleetlake.operators import fittings as fit
from fleetlake.operators import regions as reg
from fleetlake.operators import telemetry as tel
from fleetlake.plans.cells import WIDE_MERGE_CELLS_SQL
from fleetlake.plans.telemetry import HOT_PREFIX
from fleetlake.sources import tables
from fleetlake.sources.jdbc import read_registry_jdbc, registry_as_text
from fleetlake.sources.wide import ROWKEY, flat_copy_name, telemetry_catalog
from fleetlake.storage import new_run_dir

SPLIT_PREFIXES = reg.SPLIT_PREFIXES
DEFAULT_LAYOUT_BOUNDARIES = tuple("123456789abcdef")


def _vehicles(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
              jdbc_properties: Mapping[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """The registry: from the relational database when a JDBC URL is given
    (parallel id ranges), otherwise from its Parquet export in ``data_dir``."""
    if jdbc_url:
        return read_registry_jdbc(spark, jdbc_url, "vehicle", "id", num_partitions, jdbc_properties)
    return tables.read_table(spark, data_dir, tables.VEHICLE).select("id", "name")


def _wide(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.TELEMETRY_WIDE)


def vehicle_registry_read(spark: SparkSession, data_dir: str, jdbc_url: str | None = None,
                          jdbc_properties: Mapping[str, str] | None = None, num_partitions: int = 8) -> DataFrame:
    """Registry rows with ids as decimal text and names unchanged."""
    return registry_as_text(_vehicles(spark, data_dir, jdbc_url, jdbc_properties, num_partitions))


VEHICLE_REGISTRY_READ_SQL = "SELECT id::VARCHAR AS id, name FROM vehicle"


def vehicle_key_md5(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vehicle's row-key prefix: MD5 hex of its id's decimal text."""
    v = tables.read_table(spark, data_dir, tables.VEHICLE)
    return v.select("id", md5_hex(F.col("id")).alias("prefix"))


VEHICLE_KEY_MD5_SQL = "SELECT id, md5(id::VARCHAR) AS prefix FROM vehicle"


def vehicle_name_prefix(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = SPLIT_PREFIXES) -> DataFrame:
    """Ids of vehicles whose name starts with any prefix, exact case."""
    return reg.name_prefix_filter(_vehicles(spark, data_dir), prefixes).select("id")


VEHICLE_NAME_PREFIX_SQL = "SELECT id FROM vehicle WHERE starts_with(name, 'CAMC0014') OR starts_with(name, 'JMCH')"


def vehicle_name_prefix_ci(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = SPLIT_PREFIXES) -> DataFrame:
    """Ids of vehicles whose name starts with any prefix, ignoring case."""
    return reg.name_prefix_filter(_vehicles(spark, data_dir), prefixes, ignore_case=True).select("id")


VEHICLE_NAME_PREFIX_CI_SQL = (
    "SELECT id FROM vehicle WHERE lower(substr(name, 1, 8)) = 'camc0014' OR lower(substr(name, 1, 4)) = 'jmch'"
)


def vehicle_split_keys(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = SPLIT_PREFIXES) -> DataFrame:
    """Sorted distinct MD5 boundaries of the selected vehicles."""
    return reg.split_keys(_vehicles(spark, data_dir), prefixes)


_SPLIT_KEYS = (
    "SELECT DISTINCT md5(id::VARCHAR) AS boundary FROM vehicle "
    "WHERE starts_with(name, 'CAMC0014') OR starts_with(name, 'JMCH')"
)
VEHICLE_SPLIT_KEYS_SQL = f"""
SELECT (row_number() OVER (ORDER BY boundary) - 1)::INTEGER AS pos, boundary FROM ({_SPLIT_KEYS})
"""


def _split_boundaries(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = SPLIT_PREFIXES,
                      vehicles: DataFrame | None = None) -> DataFrame:
    return reg.split_boundary_set(vehicles if vehicles is not None else _vehicles(spark, data_dir), prefixes)


def region_assign(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = SPLIT_PREFIXES) -> DataFrame:
    """Region of every wide-table key under the vehicle-derived boundaries."""
    bounds = _split_boundaries(spark, data_dir, prefixes)
    return reg.assign_region(_wide(spark, data_dir).select("rowkey"), bounds)


REGION_ASSIGN_SQL = f"""
SELECT w.rowkey, (SELECT count(*) FROM ({_SPLIT_KEYS}) b WHERE b.boundary <= w.rowkey)::INTEGER AS region
FROM telemetry_wide w
"""


def region_row_counts(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = SPLIT_PREFIXES) -> DataFrame:
    """How evenly the vehicle-derived boundaries spread the wide table."""
    bounds = _split_boundaries(spark, data_dir, prefixes)
    return reg.region_row_counts(_wide(spark, data_dir), bounds)


REGION_ROW_COUNTS_SQL = f"""
WITH a AS ({REGION_ASSIGN_SQL}),
r AS (SELECT range::INTEGER AS region FROM range(0, (SELECT count(*) FROM ({_SPLIT_KEYS})) + 1)),
s AS (SELECT region, count(*) AS n, min(rowkey) AS first_key, max(rowkey) AS last_key FROM a GROUP BY 1)
SELECT r.region, coalesce(s.n, 0)::BIGINT AS n, s.first_key, s.last_key,
       coalesce(s.n, 0) / (SELECT count(*) FROM telemetry_wide)::DOUBLE AS share
FROM r LEFT JOIN s USING (region)
"""


def region_balanced_boundaries(spark: SparkSession, data_dir: str, regions: int = 16) -> DataFrame:
    """Boundaries taken from the actual keys so regions hold near-equal rows."""
    return reg.balanced_boundaries(_wide(spark, data_dir), regions)


REGION_BALANCED_BOUNDARIES_SQL = """
WITH k AS (SELECT rowkey, (row_number() OVER (ORDER BY rowkey) - 1) AS rk FROM telemetry_wide),
n AS (SELECT count(*) AS n FROM telemetry_wide),
t AS (SELECT i, (i * n) // 16 AS rk FROM range(1, 16) r(i), n)
SELECT min(i)::INTEGER AS pos, k.rowkey AS boundary FROM t JOIN k USING (rk) GROUP BY k.rowkey
"""


def region_layout_write(spark: SparkSession, data_dir: str,
                        boundaries: Sequence[str] = DEFAULT_LAYOUT_BOUNDARIES,
                        out_dir: str | None = None) -> DataFrame:
    """Write the wide table split into key-range regions (partitioned by
    region, key-sorted, Snappy, boundaries saved beside), and read it back."""
    bounds = sorted(set(boundaries), key=lambda s: s.encode("utf-8"))
    out = out_dir or new_run_dir(spark, "region_layout")
    reg.write_region_layout(_wide(spark, data_dir), bounds, out)
    return reg.read_region_layout(spark, out).select("rowkey", "region", "base_info",
                                                     "collect_info", "type")


REGION_LAYOUT_WRITE_SQL = """
SELECT rowkey, (SELECT count(*) FROM (SELECT unnest(['1','2','3','4','5','6','7','8','9','a','b','c','d','e','f']) AS b)
                WHERE b <= rowkey)::INTEGER AS region, base_info, collect_info, type
FROM telemetry_wide
"""


def region_layout_scan(spark: SparkSession, data_dir: str, start: str = f"{HOT_PREFIX}_20250310",
                       stop: str = f"{HOT_PREFIX}_20250317", boundaries: Sequence[str] = DEFAULT_LAYOUT_BOUNDARIES,
                       out_dir: str | None = None) -> DataFrame:
    """Rows with ``start <= rowkey < stop`` from the wide table's region layout.

    Only the regions that the range can touch are read. An empty bound is no
    bound.
    """
    out = out_dir or new_run_dir(spark, "region_layout")
    reg.write_region_layout(_wide(spark, data_dir), boundaries, out)
    return reg.scan_layout_range(spark, out, start, stop).select(
        "rowkey", "region", "base_info", "collect_info", "type")


REGION_LAYOUT_SCAN_SQL = f"""
SELECT * FROM ({REGION_LAYOUT_WRITE_SQL})
WHERE rowkey >= '{HOT_PREFIX}_20250310' AND rowkey < '{HOT_PREFIX}_20250317'
"""


MERGED_FAMILIES = ("base_info", "collect_info", "type", "info")


def region_layout_merge(spark: SparkSession, data_dir: str, boundaries: Sequence[str] = DEFAULT_LAYOUT_BOUNDARIES,
                        out_dir: str | None = None) -> DataFrame:
    """The wide table's region layout after the written cells were merged into it.

    Only the regions with writes are rewritten.
    """
    out = out_dir or new_run_dir(spark, "region_layout")
    wide = (_wide(spark, data_dir).withColumn("info", F.create_map().cast("map<string,string>"))
            .withColumn("versions", F.create_map().cast("map<string,bigint>")))
    reg.write_region_layout(wide, boundaries, out)
    reg.merge_cells_into_layout(spark, out, tables.read_table(spark, data_dir, tables.CELL_WRITES))
    return reg.read_region_layout(spark, out).select("rowkey", "region", *MERGED_FAMILIES)


REGION_LAYOUT_MERGE_SQL = f"""
WITH m AS ({WIDE_MERGE_CELLS_SQL})
SELECT rowkey, (SELECT count(*) FROM (SELECT unnest(['1','2','3','4','5','6','7','8','9','a','b','c','d','e','f']) AS b)
                WHERE b <= rowkey)::INTEGER AS region, base_info, collect_info, type, info
FROM m
"""


def device_record_lookup(spark: SparkSession, data_dir: str, devices: Sequence[str] = ("860000004426115", "860000004434034"),
                         boundaries: Sequence[str] = DEFAULT_LAYOUT_BOUNDARIES, out_dir: str | None = None) -> DataFrame:
    """All records that the given devices reported, from the wide table's region layout.

    The layout is sorted by vehicle. Bloom filters on the device number tell
    the reader which row groups can hold a device.
    """
    out = out_dir or new_run_dir(spark, "region_layout")
    wide = _wide(spark, data_dir).withColumn("device", F.trim(F.col("base_info")["imei"]))
    reg.write_region_layout(wide, boundaries, out, lookup="device")
    return reg.lookup_layout(spark, out, "device", devices).select("rowkey", "region", "base_info", "collect_info", "type")


DEVICE_RECORD_LOOKUP_SQL = f"""
SELECT * FROM ({REGION_LAYOUT_WRITE_SQL}) WHERE trim(base_info['imei'], ' ') IN ('860000004426115', '860000004434034')
"""


def device_fitting_check(spark: SparkSession, data_dir: str, hours: int = 24,
                         boundaries: Sequence[str] = DEFAULT_LAYOUT_BOUNDARIES, out_dir: str | None = None) -> DataFrame:
    """For every logged fitting of a device to a vehicle, the telemetry that followed within ``hours``."""
    out = out_dir or new_run_dir(spark, "region_layout")
    reg.write_region_layout(_wide(spark, data_dir), boundaries, out)
    fittings = fit.device_fittings(tables.read_table(spark, data_dir, tables.KV_WRITES))
    rows = reg.scan_layout_parts(spark, out, fit.fitting_ranges(fittings, hours))
    return fit.records_after_fitting(fittings, rows, hours)


DEVICE_FITTING_CHECK_SQL = """
WITH f AS (SELECT DISTINCT seq, substr(key, 6) AS imei, value AS vehicle_id, ts AS fitted_at, md5(value) AS h
           FROM kv_writes WHERE starts_with(key, 'imei:') AND field = 'vehicle_id'),
w AS (SELECT substr(rowkey, 1, 32) AS h, base_info['imei'] AS imei, try_strptime(substr(rowkey, 34, 14), '%Y%m%d%H%M%S') AS t
      FROM telemetry_wide WHERE regexp_matches(rowkey, '^[0-9a-f]{32}_[0-9]{14}'))
SELECT f.seq, f.imei, f.vehicle_id, f.fitted_at, count(w.t) AS records, count(w.t) FILTER (w.imei = f.imei) AS from_device
FROM f LEFT JOIN w ON w.h = f.h AND w.t >= f.fitted_at AND w.t < f.fitted_at + INTERVAL 24 HOUR
GROUP BY ALL
"""


def layout_time_scan(spark: SparkSession, data_dir: str, st: str = tel.DEFAULT_ST, et: str = tel.DEFAULT_ET,
                     boundaries: Sequence[str] = DEFAULT_LAYOUT_BOUNDARIES, out_dir: str | None = None) -> DataFrame:
    """Flat rows created strictly between two texts, from the wide table's region layout.

    The layout stores the catalog's cells as columns of their own, so that the
    Parquet reader applies the time bounds and the maps stay unread.
    """
    out = out_dir or new_run_dir(spark, "region_layout")
    reg.write_region_layout(_wide(spark, data_dir), boundaries, out, flat_catalog=telemetry_catalog())
    cells = {name: spec for name, spec in telemetry_catalog()["columns"].items() if spec["cf"] != ROWKEY}
    flat = reg.read_region_layout(spark, out).select(
        ROWKEY, "region",
        *[F.col(flat_copy_name(spec["cf"], spec["col"])).alias(name) for name, spec in cells.items()])
    return flat.where(tel.text_between(F.col("createAt"), st, et))


LAYOUT_TIME_SCAN_SQL = f"""
SELECT rowkey, region, base_info['name'] AS name, base_info['createAt'] AS createAt, base_info['imei'] AS imei,
       base_info['taskId'] AS taskId, base_info['confId'] AS confId
FROM ({REGION_LAYOUT_WRITE_SQL})
WHERE base_info['createAt'] > '2025-03-10 00:00:00' AND base_info['createAt'] < '2025-03-11 00:00:00'
"""


def vehicle_presplit_table(spark: SparkSession, data_dir: str, prefixes: Sequence[str] = SPLIT_PREFIXES,
                           jdbc_url: str | None = None, jdbc_properties: Mapping[str, str] | None = None,
                           out_dir: str | None = None) -> DataFrame:
    """Boundaries from the MD5 of selected registry ids, then the wide table
    written in that key-range layout; read back with its region.

    The stored table also keeps top-level copies of the telemetry catalog
    cells, so later time-range reads push their filters into Parquet.
    """
    vehicles = _vehicles(spark, data_dir, jdbc_url, jdbc_properties)
    bounds = _split_boundaries(spark, data_dir, prefixes, vehicles)
    out = out_dir or new_run_dir(spark, "presplit_table")
    reg.write_region_layout(_wide(spark, data_dir), bounds, out, flat_catalog=telemetry_catalog())
    return reg.read_region_layout(spark, out).select("rowkey", "region", "base_info",
                                                     "collect_info", "type")


VEHICLE_PRESPLIT_TABLE_SQL = f"""
SELECT w.rowkey, (SELECT count(*) FROM ({_SPLIT_KEYS}) b WHERE b.boundary <= w.rowkey)::INTEGER AS region,
       w.base_info, w.collect_info, w.type
FROM telemetry_wide w
"""


def vehicle_telemetry_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows of every registered vehicle (0 when none)."""
    return tel.vehicle_telemetry_counts(_vehicles(spark, data_dir), _wide(spark, data_dir))


VEHICLE_TELEMETRY_COUNTS_SQL = """
SELECT v.id, v.name, count(w.rowkey)::BIGINT AS n
FROM vehicle v LEFT JOIN telemetry_wide w ON substr(w.rowkey, 1, 32) = md5(v.id::VARCHAR)
GROUP BY v.id, v.name
"""


def vehicles_without_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered vehicles with no telemetry row at all."""
    return tel.vehicles_without_telemetry(_vehicles(spark, data_dir), _wide(spark, data_dir))


VEHICLES_WITHOUT_TELEMETRY_SQL = """
SELECT id, name FROM vehicle v
WHERE NOT EXISTS (SELECT 1 FROM telemetry_wide w WHERE substr(w.rowkey, 1, 32) = md5(v.id::VARCHAR))
"""


def telemetry_unknown_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Telemetry rows per key prefix that matches no registered vehicle."""
    return tel.unknown_vehicle_counts(_vehicles(spark, data_dir), _wide(spark, data_dir))


TELEMETRY_UNKNOWN_VEHICLES_SQL = """
SELECT substr(rowkey, 1, 32) AS prefix, count(*)::BIGINT AS n FROM telemetry_wide w
WHERE NOT EXISTS (SELECT 1 FROM vehicle v WHERE md5(v.id::VARCHAR) = substr(w.rowkey, 1, 32))
GROUP BY 1
"""
