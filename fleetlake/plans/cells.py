"""Cell-write jobs: current state, conflicts and merging into wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetlake.operators import cells as cell_ops
from fleetlake.sources import tables
from fleetlake.storage import new_run_dir


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_table(spark, data_dir, tables.CELL_WRITES)


def wide_put_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current value and version of every written cell (greatest version wins)."""
    return cell_ops.fold_cells(_cells(spark, data_dir))


# Ties on the greatest version resolve to the greatest value, as in the job.
WIDE_PUT_FOLD_SQL = """
SELECT rowkey, cf, qualifier, arg_max(value, (version, value)) AS value, max(version) AS version
FROM cell_writes GROUP BY 1, 2, 3
"""


def cell_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell versions written with different values (undefined winner)."""
    return cell_ops.write_conflicts(_cells(spark, data_dir))


CELL_WRITE_CONFLICTS_SQL = """
SELECT rowkey, cf, qualifier, version, list_sort(list(DISTINCT value)) AS "values", count(*)::BIGINT AS writes
FROM cell_writes GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT value) >= 2
"""


def cells_to_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide rows built from the current cell state, one map per family."""
    return cell_ops.cells_to_wide(cell_ops.fold_cells(_cells(spark, data_dir)))


# Current cells (ties on the greatest version resolved to the greatest value,
# as in the job), pivoted into one map per family.
_FOLDED_WIDE = """
WITH c AS (SELECT rowkey, cf, qualifier, arg_max(value, (version, value)) AS value
           FROM cell_writes GROUP BY 1, 2, 3)
SELECT rowkey,
  map_from_entries(coalesce(list(struct_pack(k := qualifier, v := value)) FILTER (WHERE cf = 'base_info'), [])) AS base_info,
  map_from_entries(coalesce(list(struct_pack(k := qualifier, v := value)) FILTER (WHERE cf = 'collect_info'), [])) AS collect_info,
  map_from_entries(coalesce(list(struct_pack(k := qualifier, v := value)) FILTER (WHERE cf = 'type'), [])) AS type,
  map_from_entries(coalesce(list(struct_pack(k := qualifier, v := value)) FILTER (WHERE cf = 'info'), [])) AS info
FROM c GROUP BY rowkey
"""
CELLS_TO_WIDE_SQL = _FOLDED_WIDE

WIDE_MERGE_CELLS_SQL = f"""
WITH w AS ({_FOLDED_WIDE})
SELECT coalesce(s.rowkey, w.rowkey) AS rowkey,
  map_concat(coalesce(s.base_info, MAP {{}}), coalesce(w.base_info, MAP {{}})) AS base_info,
  map_concat(coalesce(s.collect_info, MAP {{}}), coalesce(w.collect_info, MAP {{}})) AS collect_info,
  map_concat(coalesce(s.type, MAP {{}}), coalesce(w.type, MAP {{}})) AS type,
  coalesce(w.info, MAP {{}}) AS info
FROM telemetry_wide s FULL OUTER JOIN w ON s.rowkey = w.rowkey
"""


def wide_merge_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the current written cells into the wide table and write the
    merged table as a new version beside (never over) the input."""
    wide = tables.read_table(spark, data_dir, tables.TELEMETRY_WIDE)
    merged = cell_ops.merge_cells_into_wide(wide, cell_ops.fold_cells(_cells(spark, data_dir)))
    out = out_dir or new_run_dir(spark, "wide_merge")
    merged.write.mode("errorifexists").option("compression", "snappy").parquet(out)
    return spark.read.parquet(out)
