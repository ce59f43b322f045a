"""Batch jobs.  Each ``*_job(spark, tables_dir)`` reads the tables it needs
from ``tables_dir`` (``<name>.parquet`` files) and returns its result."""
