"""The wide-column table: ``rowkey`` plus one ``MAP<STRING,STRING>`` per family.

A *catalog* maps flat column names to ``(family, qualifier)``; the pseudo
family ``rowkey`` names the key itself. Reading through a catalog turns the
sparse maps into ordinary string columns: an absent or null entry is null and
present values pass unchanged.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

FAMILIES = ("base_info", "collect_info", "type")
ROWKEY = "rowkey"

# The telemetry catalog: row key plus the five base_info qualifiers.
TELEMETRY_QUALIFIERS = ("name", "createAt", "imei", "taskId", "confId")


def telemetry_catalog(family: str = "base_info", qualifiers: Sequence[str] = TELEMETRY_QUALIFIERS) -> dict:
    """Catalog of the telemetry view: ``rowkey`` plus one column per qualifier,
    in the JSON shape ``{"columns": {name: {"cf", "col", "type"}}}``."""
    columns = {ROWKEY: {"cf": ROWKEY, "col": ROWKEY, "type": "string"}}
    for q in qualifiers:
        columns[q] = {"cf": family, "col": q, "type": "string"}
    return {"columns": columns}


def catalog_json(catalog: Mapping) -> str:
    return json.dumps(catalog, sort_keys=False)


def cell(family: str, qualifier: str) -> Column:
    """One ``family:qualifier`` cell as a string column; missing gives null.
    Qualifier lookup is exact and case-sensitive."""
    return F.col(family).getItem(qualifier)


def flat_copy_name(family: str, qualifier: str) -> str:
    """Name of the top-level copy of one cell in a stored wide table."""
    return f"{family}__{qualifier}"


def with_flat_copies(wide: DataFrame, catalog: Mapping) -> DataFrame:
    """Add a top-level copy of every catalog cell (``<family>__<qualifier>``).

    Stored beside the maps, the copies let filters on catalog columns reach the
    Parquet reader (map entries cannot be pushed down) and let a scan read one
    narrow column instead of a whole map.
    """
    out = wide
    for spec in catalog["columns"].values():
        if spec["cf"] != ROWKEY:
            out = out.withColumn(flat_copy_name(spec["cf"], spec["col"]), cell(spec["cf"], spec["col"]))
    return out


def catalog_scan(wide: DataFrame, catalog: Mapping | str) -> DataFrame:
    """Flat view of a wide table through a catalog (dict or its JSON text).

    Only the families the catalog names are read, so Parquet column pruning
    skips the rest. Where the table stores a top-level copy of a cell (see
    :func:`with_flat_copies`), the copy is read instead of the map.
    """
    if isinstance(catalog, str):
        catalog = json.loads(catalog)
    present = set(wide.columns)
    cols = []
    for name, spec in catalog["columns"].items():
        family, qualifier = spec["cf"], spec["col"]
        if family == ROWKEY:
            src = F.col(ROWKEY)
        elif flat_copy_name(family, qualifier) in present:
            src = F.col(flat_copy_name(family, qualifier))
        else:
            src = cell(family, qualifier)
        cols.append(src.cast(spec.get("type", "string")).alias(name))
    return wide.select(*cols)


def cell_project(wide: DataFrame, family: str = "base_info", qualifier: str = "createAt") -> DataFrame:
    """``rowkey`` and one cell as ``value``; rows lacking the cell stay."""
    if family not in wide.columns:
        raise ValueError(f"unknown column family {family!r}")
    return wide.select(F.col(ROWKEY), cell(family, qualifier).alias("value"))


def key_range(wide: DataFrame, start: str, stop: str | None) -> DataFrame:
    """Rows with ``start <= rowkey < stop`` in byte order (bounds may be key
    prefixes); an empty or missing stop means no upper bound.

    Both comparisons are plain column predicates, so they reach the Parquet
    reader as pushed filters and row groups outside the range are skipped.
    """
    cond = F.col(ROWKEY) >= F.lit(start)
    if stop:
        cond = cond & (F.col(ROWKEY) < F.lit(stop))
    return wide.where(cond)


def register_external_table(spark: SparkSession, name: str, location: str, fmt: str = "parquet") -> str:
    """Register ``location`` as an external table ``name`` without copying.

    An existing external table of that name is re-pointed (its files are never
    touched); a managed table of that name is left alone and an error raised.
    Returns the table name.
    """
    if spark.catalog.tableExists(name):
        table = spark.catalog.getTable(name)
        if (table.tableType or "").upper() != "EXTERNAL":
            raise RuntimeError(f"{name} exists and is not an external table")
        spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE IDENTIFIER(:t) USING {fmt} LOCATION '{escaped}'", args={"t": name})
    return name


def read_map_table(spark: SparkSession, name: str, family: str = "base_info") -> DataFrame:
    """``rowkey`` and one family map (as ``value``) of a registered wide table.

    The file listing is refreshed first, so files added to the location since
    the last read are seen.
    """
    spark.catalog.refreshTable(name)
    return spark.table(name).select(F.col(ROWKEY), F.col(family).alias("value"))
