"""Cells of the wide table: puts, current state, and conversion to and from
wide rows.

A cell is ``(rowkey, cf, qualifier)``; each put carries a ``version`` and the
greatest version wins. Current state is one aggregation over the puts (the
``max`` of ``(version, value)``), which combines partially in every task and
is therefore insensitive to hot rows and to the order puts arrive in.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.sources.wide import FAMILIES

CELL_KEY = ("rowkey", "cf", "qualifier")
WRITE_FAMILIES = ("base_info", "collect_info", "type", "info")


def fold_cells(cells: DataFrame) -> DataFrame:
    """Current cell state: for each cell the value of the greatest version.

    Ties on the greatest version resolve to the greatest value, so the result
    is deterministic.
    """
    latest = cells.groupBy(*CELL_KEY).agg(F.max(F.struct("version", "value")).alias("w"))
    return latest.select(*CELL_KEY, F.col("w.value").alias("value"), F.col("w.version").alias("version"))


def write_conflicts(cells: DataFrame) -> DataFrame:
    """Cell versions written with two or more distinct values.

    Exact repeats are first combined (with their count), so the final step
    only sees distinct values of one cell version.
    """
    key = [*CELL_KEY, "version"]
    per_value = cells.groupBy(*key, "value").agg(F.count(F.lit(1)).alias("c"))
    per_version = per_value.groupBy(*key).agg(
        F.count(F.lit(1)).alias("distinct_values"),
        F.sum("c").alias("writes"),
        F.sort_array(F.collect_list("value")).alias("values"),
    )
    return (per_version.where(F.col("distinct_values") >= 2)
            .select(*key, "values", F.col("writes").cast("bigint")))


def _family_map(family: str) -> Column:
    entry = F.when(F.col("cf") == F.lit(family), F.struct(F.col("qualifier").alias("key"), F.col("value")))
    return F.map_from_entries(F.collect_list(entry)).alias(family)


def cells_to_wide(state: DataFrame, families: Sequence[str] = WRITE_FAMILIES) -> DataFrame:
    """Wide rows from current cell state: one map per family (empty when the
    row has no cell in it)."""
    return state.groupBy("rowkey").agg(*[_family_map(f) for f in families])


def _merge_maps(stored: Column, written: Column) -> Column:
    """Stored entries with every written qualifier replaced or added.

    Rows without writes (most of them) pass their map through untouched; only
    written rows pay for the entry-by-entry merge.
    """
    empty = F.create_map().cast("map<string,string>")
    base = F.coalesce(stored, empty)
    keep = F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(written), k))
    return F.when(written.isNull(), base).otherwise(F.map_concat(keep, written))


def merge_cells_into_wide(wide: DataFrame, state: DataFrame,
                          families: Sequence[str] = WRITE_FAMILIES) -> DataFrame:
    """Upsert current cell state into wide rows; other entries and rows stay.

    Stored entries count as older than every write. Families the wide table
    lacks start empty. Both sides meet in one full outer join on ``rowkey``.
    """
    written = cells_to_wide(state, families).select("rowkey", *[F.col(f).alias(f"w_{f}") for f in families])
    joined = wide.select("rowkey", *[f for f in families if f in wide.columns]).join(written, "rowkey", "full_outer")
    return joined.select("rowkey", *[
        _merge_maps(F.col(f) if f in wide.columns else F.lit(None).cast("map<string,string>"), F.col(f"w_{f}")).alias(f)
        for f in families])


def cells_to_versions(state: DataFrame, families: Sequence[str] = WRITE_FAMILIES) -> DataFrame:
    """Wide rows from current cell state, each cell with its version: one map of ``version, value`` per family."""
    def entries(family: str) -> Column:
        entry = F.struct(F.col("qualifier"), F.struct("version", "value"))
        return F.map_from_entries(F.collect_list(F.when(F.col("cf") == family, entry))).alias(f"w_{family}")
    return state.groupBy("rowkey").agg(*map(entries, families))


def merge_versions(rows: DataFrame, keys: Sequence[str], families: Sequence[str] = WRITE_FAMILIES) -> DataFrame:
    """Wide rows with every written cell that is newer than the stored one.

    ``rows`` holds the wide rows and, marked ``written``, those of
    :func:`cells_to_versions`; ``keys`` tell which belong together, and null
    keys belong to nothing. Rows already dealt out by ``keys`` stay where they
    are. ``versions`` holds the version of each stored cell that was written;
    cells without one are older than every write. Rows without writes (most of
    them) pass their maps through; only written rows pay for the merge.
    """
    def name(family: str, qualifier: Column) -> Column:
        return F.concat(F.lit(f"{family}:"), qualifier)

    def merged(family: str) -> Column:
        def choose(qualifier: Column, old: Column, new: Column) -> Column:
            version = F.element_at("versions", name(family, qualifier))
            newer = version.isNull() | (new["version"] > version) | ((new["version"] == version) & (new["value"] > old))
            return F.when(new.isNotNull() & newer, new["value"]).otherwise(old)
        old, new = F.coalesce(family, no_text), F.col(f"w_{family}")
        return F.when(new.isNull(), old).otherwise(F.map_zip_with(old, new, choose)).alias(family)

    def written_versions(family: str) -> Column:
        return F.transform(F.map_entries(F.coalesce(f"w_{family}", no_writes)),
                           lambda entry: F.struct(name(family, entry["key"]), entry["value"]["version"]))

    no_text = F.create_map().cast("map<string,string>")
    no_writes = F.create_map().cast("map<string,struct<version:bigint,value:string>>")
    new_versions = F.map_from_entries(F.concat(*map(written_versions, families)))
    old_versions = F.coalesce("versions", F.create_map().cast("map<string,bigint>"))
    unwritten = reduce(Column.__and__, [F.col(f"w_{f}").isNull() for f in families])
    versions = F.when(unwritten, old_versions).otherwise(
        F.map_zip_with(old_versions, new_versions, lambda _, old, new: F.greatest(old, new))).alias("versions")
    known = reduce(Column.__and__, [F.col(k).isNotNull() for k in keys])
    same = Window.partitionBy(*keys)
    writes = {f"w_{f}": F.when(known, F.first(f"w_{f}", ignorenulls=True).over(same)).otherwise(F.col(f"w_{f}")) for f in families}
    joined = (rows.withColumns(writes | {"_new": F.every("written").over(same) | ~known})
              .where(~F.col("written") | F.col("_new")))
    others = [c for c in rows.columns if c not in (*families, *writes, "versions", "written")]
    return joined.select(*others, *map(merged, families), versions)


def wide_to_cells(wide: DataFrame, families: Sequence[str] = FAMILIES) -> DataFrame:
    """One row per stored map entry: ``(rowkey, cf, qualifier, value)``."""
    cells = [wide.select("rowkey", F.lit(f).alias("cf"), F.explode(f).alias("qualifier", "value")) for f in families]
    return reduce(DataFrame.unionByName, cells)


def qualifier_inventory(wide: DataFrame, families: Sequence[str] = FAMILIES) -> DataFrame:
    """Per ``(cf, qualifier)``: rows holding it, null and empty values, and the
    greatest value length in code points."""
    cells = wide_to_cells(wide, families)
    return cells.groupBy("cf", "qualifier").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("value").isNull(), 1)).alias("nulls"),
        F.count(F.when(F.col("value") == F.lit(""), 1)).alias("empties"),
        F.max(F.char_length("value")).cast("int").alias("max_len"),
    )
