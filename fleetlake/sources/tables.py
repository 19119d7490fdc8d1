"""Named tables stored as Parquet in one folder.

The platform's data sets, one Parquet file (or folder) each:

* ``telemetry_wide`` – wide-column export: ``rowkey`` plus one string map per
  column family (``base_info``, ``collect_info``, ``type``).
* ``cell_writes`` – cell puts to the wide table with their versions.
* ``message_log`` – topic log in the message-queue source shape.
* ``kv_hashes`` / ``kv_writes`` – key-value hash snapshot and later writes.
* ``vehicle`` – relational vehicle registry export.
* ``text_lines`` – lines of a plain text file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TELEMETRY_WIDE = "telemetry_wide"
CELL_WRITES = "cell_writes"
MESSAGE_LOG = "message_log"
KV_HASHES = "kv_hashes"
KV_WRITES = "kv_writes"
VEHICLE = "vehicle"
TEXT_LINES = "text_lines"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one named table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))
