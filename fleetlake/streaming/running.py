"""Running aggregates over file streams.

Each query aggregates in Spark's state store (kept in the checkpoint, so a
restart continues where it stopped) and runs in ``update`` mode: every batch
emits only the groups it changed, which are added to a state table. The current
table is, per key, the row of the latest batch. The final state does not depend on how the input is cut into files or
batches.

For large state, set ``spark.sql.streaming.stateStore.providerClass`` to the
RocksDB provider so state lives off-heap and spills to local disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from fleetlake.functions import timetext
from fleetlake.functions.text import space_tokens
from fleetlake.operators.cells import CELL_KEY, fold_cells
from fleetlake.streaming.batches import read_batches, write_batch


class RunningAggregate:
    """A streaming aggregation of the columns ``schema`` whose changed groups are stored per batch."""

    def __init__(self, job_dir: str, keys: Sequence[str], schema: str):
        self.job_dir = job_dir
        self.keys = list(keys)
        self.schema = StructType.fromDDL(schema)

    @property
    def checkpoint(self) -> str:
        return f"{self.job_dir}/checkpoint"

    @property
    def state_dir(self) -> str:
        return f"{self.job_dir}/state"

    def _upsert(self, changed: DataFrame, batch_id: int) -> None:
        # Written in one action: a separate emptiness check would run the
        # batch's stateful aggregation a second time. A batch that changed
        # nothing leaves an empty part, which readers simply find no rows in.
        write_batch(changed, self.state_dir, batch_id)

    def start(self, aggregated: DataFrame, trigger: str = "availableNow") -> StreamingQuery:
        writer = (aggregated.writeStream.outputMode("update").foreachBatch(self._upsert)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if trigger == "availableNow" else writer.trigger(
            processingTime=trigger)
        return writer.start()

    def run_to_end(self, aggregated: DataFrame, trigger: str = "availableNow") -> None:
        query = self.start(aggregated, trigger)
        try:
            if trigger == "availableNow":
                query.awaitTermination()
            else:
                query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()

    def current(self, spark: SparkSession) -> DataFrame:
        others = [c for c in self.schema.names if c not in self.keys]
        latest = (read_batches(spark, self.state_dir, self.schema).groupBy(*self.keys)
                  .agg(F.max_by(F.struct(*others), "batch").alias("latest")))
        return latest.select(*self.keys, "latest.*")


class RunningCells(RunningAggregate):
    """Current cells of a stream of cell writes, kept without a state store.

    Each batch stores the greatest version of the cells it wrote, and readers
    take the greatest over all batches (ties: greatest value). So the order in
    which writes arrive does not matter, and no batch holds earlier cells.
    """

    def __init__(self, job_dir: str):
        super().__init__(job_dir, CELL_KEY, "rowkey string, cf string, qualifier string, value string, version bigint")

    def _upsert(self, changed: DataFrame, batch_id: int) -> None:
        super()._upsert(fold_cells(changed), batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        return fold_cells(read_batches(spark, self.state_dir, self.schema))


def wide_file_stream(spark: SparkSession, path: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(path)


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.option("lineSep", "\n").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.text(path)


DAILY_COUNTS = "day string, n bigint"
WORD_COUNTS = "word string, n bigint"


def daily_counts_stream(wide: DataFrame) -> DataFrame:
    """Running ``(day, n)`` over well-formed createAt."""
    day = timetext.day_of(F.col("base_info")["createAt"])
    return (wide.select(day.alias("day")).where(F.col("day").isNotNull())
            .groupBy("day").agg(F.count(F.lit(1)).alias("n")))


def word_counts_stream(lines: DataFrame) -> DataFrame:
    """Running ``(word, n)`` over space-separated tokens."""
    tokens = lines.select(F.explode(space_tokens(F.col("value"))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
