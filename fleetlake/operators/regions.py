"""Key-range regions: boundaries, assignment, balance and the stored layout.

``N`` sorted boundaries cut the key space into ``N + 1`` half-open regions; a
key's region is the number of boundaries less than or equal to it, so a key
equal to a boundary opens the upper region.

Boundaries are a DataFrame of any length. They are grouped by their first
characters, so that a key is compared only with the few boundaries that share
its prefix (see :func:`assign_region`).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.keys import md5_hex
from fleetlake.operators.cells import WRITE_FAMILIES, cells_to_versions, fold_cells, merge_versions
from fleetlake.operators.ranking import with_positions
from fleetlake.sources.wide import cell, with_flat_copies
from fleetlake.storage import exists, stored

PREFIX_LENGTH = 4
SPLIT_PREFIXES = ("CAMC0014", "JMCH")


# ---------------------------------------------------------------- boundaries

def name_prefix_filter(vehicles: DataFrame, prefixes: Sequence[str] = SPLIT_PREFIXES,
                       ignore_case: bool = False) -> DataFrame:
    """Vehicles whose name starts with any of the non-empty prefixes (no
    trimming; null and empty names never match)."""
    name = F.col("name")
    if ignore_case:
        conds = [F.lower(F.substring(name, 1, len(p))) == F.lit(p.lower()) for p in prefixes]
    else:
        conds = [name.startswith(p) for p in prefixes]
    cond = conds[0]
    for c in conds[1:]:
        cond = cond | c
    return vehicles.where(cond)


def split_boundary_set(vehicles: DataFrame, prefixes: Sequence[str] = SPLIT_PREFIXES) -> DataFrame:
    """Distinct MD5 hashes of the selected vehicles' ids, as ``boundary`` (unordered)."""
    selected = name_prefix_filter(vehicles, prefixes).where(F.col("id").isNotNull())
    return selected.select(md5_hex(F.col("id")).alias("boundary")).distinct()


def split_keys(vehicles: DataFrame, prefixes: Sequence[str] = SPLIT_PREFIXES) -> DataFrame:
    """Distinct MD5 boundaries of the selected vehicles' ids: ``(pos, boundary)``
    with ``pos`` the 0-based rank in code-point order."""
    ranked = with_positions(split_boundary_set(vehicles, prefixes), ["boundary"])
    return ranked.select(F.col("pos").cast("int").alias("pos"), "boundary")


def boundary_table(spark: SparkSession, boundaries: Sequence[str] | DataFrame) -> DataFrame:
    """Distinct boundaries as a DataFrame with one column ``boundary``."""
    if not isinstance(boundaries, DataFrame):
        boundaries = spark.createDataFrame([(b,) for b in boundaries], "boundary string")
    return boundaries.select("boundary").where(F.col("boundary").isNotNull()).distinct()


def balanced_boundaries(wide: DataFrame, regions: int = 16, key: str = "rowkey") -> DataFrame:
    """Boundaries that cut the sorted keys into ``regions`` near-equal parts.

    Boundary ``i`` (1..regions-1) is the key at 0-based rank
    ``floor(i * N / regions)``; a key chosen for several ``i`` is listed once
    at the smallest. Exact: the ranks come from a range-partitioned sort.
    """
    if regions < 1:
        raise ValueError("regions must be at least 1")
    spark = wide.sparkSession
    keys = wide.select(F.col(key).alias("k")).where(F.col("k").isNotNull())
    n = keys.count()  # a plain count: no need to rank the keys for it
    positioned = with_positions(keys, ["k"], "rank")
    targets = spark.createDataFrame(
        [(i, (i * n) // regions) for i in range(1, regions) if n > 0], "pos int, rank bigint"
    )
    picked = positioned.join(F.broadcast(targets), "rank")
    return picked.groupBy("k").agg(F.min("pos").alias("pos")).select(
        F.col("pos").cast("int"), F.col("k").alias("boundary"))


# ---------------------------------------------------------------- assignment

def assign_region(df: DataFrame, boundaries: Sequence[str] | DataFrame, key: str = "rowkey",
                  region_col: str = "region") -> DataFrame:
    """Add the region of each row's key; null for a null key.

    A boundary whose first characters sort lower than a key's is below the key,
    and one whose first characters sort higher is above it. So a key's region
    is the number of boundaries with lower prefixes plus those of its own
    prefix that are ``<=`` the key. The lookup has one row per prefix of a key
    or boundary; hashed keys have at most 65,536. It is stored first, so that
    Spark knows its size and need not shuffle ``df`` to join a small one.
    """
    prefix = F.substring(F.col(key), 1, PREFIX_LENGTH)
    prefixes = (boundary_table(df.sparkSession, boundaries)
                .select(F.substring("boundary", 1, PREFIX_LENGTH).alias("_p"), "boundary")
                .unionByName(df.select(prefix.alias("_p")).distinct().withColumn("boundary", F.lit(None).cast("string")))
                .groupBy("_p").agg(F.collect_list("boundary").alias("_same")))
    lower = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    lookup = stored(prefixes.withColumn("_before", F.coalesce(F.sum(F.size("_same")).over(lower), F.lit(0))), "region_lookup")
    joined = df.join(lookup, prefix == F.col("_p"), "left")
    region = F.col("_before") + F.size(F.filter("_same", lambda b: b <= F.col(key)))
    return joined.withColumn(region_col, region.cast("int")).drop("_p", "_same", "_before")


def region_row_counts(df: DataFrame, boundaries: Sequence[str] | DataFrame, key: str = "rowkey") -> DataFrame:
    """Rows, first and last key and share of every region 0..N, empty ones included."""
    spark = df.sparkSession
    bounds = stored(boundary_table(spark, boundaries), "boundaries")
    stats = assign_region(df.select(key), bounds, key).groupBy("region").agg(
        F.count(F.lit(1)).alias("n"), F.min(key).alias("first_key"), F.max(key).alias("last_key"))
    regions = spark.range(0, bounds.count() + 1).select(F.col("id").cast("int").alias("region"))
    total = df.where(F.col(key).isNotNull()).count()
    n = F.coalesce(F.col("n"), F.lit(0)).cast("bigint")
    return regions.join(stats, "region", "left").select(
        "region", n.alias("n"), "first_key", "last_key", (n / F.lit(max(total, 1))).alias("share"))


# ---------------------------------------------------------------- stored layout
#
# A layout is a folder of Parquet files with one sub-folder ``part=<n>`` for each
# region, or for every few neighbouring regions where there are more than
# MAX_PARTS. The rows keep their ``region``. Beside them lie the boundaries and
# an empty table with the columns, so that a layout without rows can be read.

BOUNDARIES_DIR = "_regions"
SCHEMA_DIR = "_schema"
MAX_PARTS = 256


def write_region_layout(df: DataFrame, boundaries: Sequence[str] | DataFrame, path: str, key: str = "rowkey",
                        compression: str = "snappy", flat_catalog: dict | None = None,
                        lookup: str | None = None) -> str:
    """Write ``df`` divided by region, key-sorted within each region.

    With ``flat_catalog``, top-level copies of its cells are stored too (see
    :func:`fleetlake.sources.wide.with_flat_copies`). ``lookup`` names a column
    that gets Bloom filters, for finding rows by values that the key order
    scatters.
    """
    spark = df.sparkSession
    if flat_catalog:
        df = with_flat_copies(df, flat_catalog)
    boundary_table(spark, boundaries).coalesce(1).write.mode("errorifexists").parquet(f"{path}/{BOUNDARIES_DIR}")
    assigned = _with_parts(df, spark, path, key)
    assigned.limit(0).coalesce(1).write.parquet(f"{path}/{SCHEMA_DIR}")
    options = {"compression": compression}
    if lookup:
        options[f"parquet.bloom.filter.enabled#{lookup}"] = "true"
    _write_parts(_in_key_order(assigned, key), path, key, "append", options)
    return path


def _regions_per_part(spark: SparkSession, path: str) -> int:
    return -(-(load_boundaries(spark, path).count() + 1) // MAX_PARTS)


def _with_parts(df: DataFrame, spark: SparkSession, path: str, key: str) -> DataFrame:
    """``df`` with the ``region`` and ``part`` of each row in the layout at ``path``."""
    assigned = assign_region(df, load_boundaries(spark, path), key)
    return assigned.withColumn("part", F.floor(F.col("region") / _regions_per_part(spark, path)).cast("int"))


def _in_key_order(df: DataFrame, key: str) -> DataFrame:
    """Range-partitioning on ``(part, key)`` spreads a large region over many
    tasks, while each file holds one sorted run of keys."""
    return df.repartitionByRange("part", key)


def _write_parts(df: DataFrame, path: str, key: str, mode: str, options: dict[str, str]) -> None:
    """Write rows that :func:`_in_key_order` has dealt out."""
    (df.sortWithinPartitions("part", key)
     .write.mode(mode).options(**options).partitionBy("part").parquet(path))


def load_boundaries(spark: SparkSession, layout_path: str) -> DataFrame:
    """The boundaries saved with a layout, as ``boundary``."""
    path = f"{layout_path}/{BOUNDARIES_DIR}"
    if not exists(spark, path):
        raise FileNotFoundError(f"no region boundaries saved at {path}")
    return spark.read.schema("boundary string").parquet(path)


def read_region_layout(spark: SparkSession, layout_path: str) -> DataFrame:
    return spark.read.schema(spark.read.parquet(f"{layout_path}/{SCHEMA_DIR}").schema).parquet(layout_path)


def scan_layout_range(spark: SparkSession, layout_path: str, start: str, stop: str | None,
                      key: str = "rowkey") -> DataFrame:
    """Rows of a stored layout with ``start <= key < stop``, reading only the
    regions that can hold such keys (partition pruning from the saved
    boundaries) and pushing the key range into the Parquet reader."""
    bounds = load_boundaries(spark, layout_path)
    width = _regions_per_part(spark, layout_path)
    lo = bounds.where(F.col("boundary") <= start).count()
    cond = (F.col("part") >= lo // width) & (F.col("region") >= lo) & (F.col(key) >= F.lit(start))
    if stop:
        hi = bounds.where(F.col("boundary") < stop).count()
        cond = cond & (F.col("part") <= hi // width) & (F.col("region") <= hi) & (F.col(key) < F.lit(stop))
    return read_region_layout(spark, layout_path).where(cond)


def scan_layout_parts(spark: SparkSession, layout_path: str, ranges: DataFrame) -> DataFrame:
    """The rows of all parts that one of the key ranges ``start, stop`` can touch.

    At most :data:`MAX_PARTS` part numbers come to the driver, however many
    ranges there are; the parts are then chosen when the files are listed.
    """
    ends = [_with_parts(ranges.select(F.col(end).alias("rowkey")).distinct(), spark, layout_path, "rowkey")
            .select(F.col("rowkey").alias(end), F.col("part").alias(f"{end}_part")) for end in ("start", "stop")]
    touched = ranges.join(ends[0], "start").join(ends[1], "stop").where("start < stop").select(
        F.explode(F.sequence("start_part", "stop_part")).alias("part")).distinct()
    return read_region_layout(spark, layout_path).where(F.col("part").isin([r.part for r in touched.collect()]))


def lookup_layout(spark: SparkSession, layout_path: str, column: str, values: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` is one of ``values``; Bloom filters skip the row groups without them.

    The values are compared one by one, as Spark pushes only short lists to the reader.
    """
    match = reduce(Column.__or__, [F.col(column) == F.lit(v) for v in sorted(set(values))], F.lit(False))
    return read_region_layout(spark, layout_path).where(match)


def merge_cells_into_layout(spark: SparkSession, layout_path: str, cells: DataFrame, key: str = "rowkey") -> None:
    """Merge cell writes into a layout of wide rows, rewriting only the parts that they touch.

    The layout has a map column for each family and ``versions``, the version of
    every cell that was written (``family:qualifier``). So merges may come in any
    order and again: a write takes its place unless a greater version, or the
    same version with a greater value, is there.
    """
    written = _with_parts(stored(cells_to_versions(fold_cells(cells)), "merge_cells"), spark, layout_path, key)
    touched = [r.part for r in written.select("part").distinct().collect()]  # at most MAX_PARTS
    if not touched:
        return
    layout = read_region_layout(spark, layout_path)
    rows = layout.where(F.col("part").isin(touched)).select(key, "region", "part", *WRITE_FAMILIES, "versions")
    # One shuffle brings each row to its writes and to its place in the new files.
    both = rows.withColumn("written", F.lit(False)).unionByName(
        written.withColumn("written", F.lit(True)), allowMissingColumns=True)
    merged = merge_versions(_in_key_order(both, key), ["part", key])
    for name in layout.columns:  # copies of cells follow the maps
        if name not in merged.columns:
            merged = merged.withColumn(name, cell(*name.split("__", 1)))
    _write_parts(merged.select(*layout.columns), layout_path, key, "overwrite",
                 {"compression": "snappy", "partitionOverwriteMode": "dynamic"})
