"""fleetlake: Spark-native analytics for connected-vehicle telemetry.

The package is organised by role:

* ``functions`` – column expressions (tokenizing, key hashing, time-text
  validation, payload parsing, UTF-8 repair, pattern translation).
* ``sources`` – readers and writers for the stored shapes: the wide-column
  table export, key-value hashes, message logs, text files and the relational
  vehicle registry.
* ``operators`` – DataFrame -> DataFrame transformations (counts, folds,
  joins, region layout, offset bookkeeping, word counts, sketches).
* ``plans`` – runnable jobs: each takes a ``SparkSession`` and the folder that
  holds the tables and returns a DataFrame.
* ``streaming`` – Structured Streaming jobs: resumable ingest with
  replay-safe writes and offset commits, plus running aggregates.
"""

__version__ = "0.1.0"
