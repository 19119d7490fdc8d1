"""Session settings the jobs are designed around.

The jobs never change session settings themselves; deployments apply these
when building the session (see :func:`builder`).

* Adaptive execution re-plans at stage boundaries: it coalesces small shuffle
  partitions, turns a shuffle join into a broadcast join when a side turns out
  small, and splits skewed partitions of a shuffle join (a device or vehicle
  holding a third of all rows).
* Lookup sides (device hashes, offsets, boundaries) carry no broadcast hints:
  Spark broadcasts those of up to 64 MB and joins larger ones by a shuffle.
* ``spark.sql.shuffle.partitions`` should keep shuffle blocks near
  100-200 MB at the target volume; with adaptive coalescing it can be set
  high (for example 8,000 for 100 TB) and shrink at run time.
* ``spark.sql.files.maxPartitionBytes`` of 256 MB keeps scan tasks few while
  staying within executor memory for the wide maps.
* Streaming aggregations keep their state in RocksDB, off the JVM heap.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SCALE_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(64 * 1024 * 1024),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def builder(app: str = "fleetlake", master: str | None = None, shuffle_partitions: int | None = None,
            extra: Mapping[str, str] | None = None) -> SparkSession.Builder:
    """A session builder with :data:`SCALE_CONF` applied."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in SCALE_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b
