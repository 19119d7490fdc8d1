"""Devices that fall silent, watched on the message stream.

Records may arrive in any order and however late. So what is kept of a device
is not when it was last heard, but the first and last record of every stretch
of time that it was heard in. Stretches are as long as the silence looked for,
so none can hide inside one. Each batch updates these rows, and a late record
may thereby shorten, split or undo a silence that was reported before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.functions.payload import decode_utf8
from fleetlake.streaming.running import RunningAggregate

HEARD = "device string, stretch bigint, first_at timestamp, last_at timestamp"


def heard_stream(log: DataFrame, silence_s: int) -> DataFrame:
    """Running ``device, stretch, first_at, last_at``; records without a key tell the time only (``device`` null)."""
    stretch = F.floor(F.unix_micros("timestamp") / (silence_s * 1_000_000))
    return (log.groupBy(decode_utf8(F.col("key")).alias("device"), stretch.alias("stretch"))
            .agg(F.min("timestamp").alias("first_at"), F.max("timestamp").alias("last_at")))


class SilenceWatch(RunningAggregate):
    """Watches for devices that send nothing for more than ``silence_s`` seconds.

    :meth:`report` can be read at any time, also while the stream runs.
    """

    def __init__(self, job_dir: str, silence_s: int = 72 * 3600):
        super().__init__(job_dir, ["device", "stretch"], HEARD)
        self.silence_s = silence_s

    def watch(self, log: DataFrame, trigger: str = "availableNow") -> None:
        """Read the message stream ``log`` to its present end."""
        self.run_to_end(heard_stream(log, self.silence_s), trigger)

    def report(self, spark: SparkSession) -> DataFrame:
        """``device, silent_from, returned_at`` of every silence by what is known now.

        A silence that lasts has no ``returned_at``; it is measured against the
        latest record of any device.
        """
        heard = self.current(spark)
        now = heard.agg(F.max("last_at").alias("now"))  # one row
        order = Window.partitionBy("device").orderBy("stretch")
        silences = (heard.where("device IS NOT NULL").withColumn("returned_at", F.lead("first_at").over(order))
                    .join(F.broadcast(now)).withColumn("until", F.coalesce("returned_at", "now")))
        silent = F.unix_micros("until") - F.unix_micros("last_at") > self.silence_s * 1_000_000
        return silences.where(silent).select("device", F.col("last_at").alias("silent_from"), "returned_at")
