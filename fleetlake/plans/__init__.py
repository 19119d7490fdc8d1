"""Runnable jobs.

Each job takes a ``SparkSession`` and the folder holding the platform's
tables (plus its own parameters with defaults) and returns a DataFrame.
Jobs that write output put it in a fresh folder under the shared
checkpoint folder (see :mod:`fleetlake.storage`) and return what they wrote,
read back.

Where plain SQL can state a job's result, a ``*_SQL`` constant beside the job
gives it, written for DuckDB over the tables registered as views under their
own names; the tests compare each job with its SQL.
"""
