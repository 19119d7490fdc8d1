"""Global positions in sorted order, computed without a single-task window.

A window without ``partitionBy`` moves every row into one task. Instead the
sort key is range-partitioned (one shuffle, sampled bounds), sorted inside each
partition and stored once; a row's position is the number of rows in earlier
partitions plus its index inside its own. Counts and positions come from the
same stored rows, as a second range shuffle could draw other bounds.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.storage import stored

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the record number in the low 33 bits


def with_positions(df: DataFrame, order_cols: Sequence[str], pos_col: str = "pos") -> DataFrame:
    """``df`` plus ``pos_col``: the 0-based position in ascending order of
    ``order_cols``. Other columns are joined back by the order columns, which
    must then identify rows and hold no nulls."""
    order_cols = list(order_cols)
    keys = df.select(*order_cols).repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    number = F.monotonically_increasing_id()
    keys = stored(keys.withColumn("_pid", F.spark_partition_id())
                  .withColumn("_local", number - F.shiftleft(F.col("_pid").cast("bigint"), _LOCAL_BITS)), "positions")
    counts = keys.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_base"))
    placed = (keys.join(F.broadcast(offsets), "_pid")  # one row per partition
              .select(*order_cols, (F.col("_base") + F.col("_local")).cast("bigint").alias(pos_col)))
    return placed if set(df.columns) == set(order_cols) else df.join(placed, order_cols).select(*df.columns, pos_col)
