"""Structured Streaming jobs.

* :mod:`~fleetlake.streaming.batches` – per-batch output folders that a
  replayed batch overwrites, read back as completed batches only.
* :mod:`~fleetlake.streaming.ingest` – resumable consumption of a message log
  (scale, enrich, subscribe) with offset commits after each data write.
* :mod:`~fleetlake.streaming.running` – running aggregates (daily counts,
  word counts, cell state) kept in Spark's state store across restarts.
"""
