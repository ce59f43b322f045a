"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskflow.session import scratch_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and read it back.

    This cuts the lineage: a lost executor costs a reread, not the work before.
    The table stays in its own new folder under ``spark.checkpoint.dir`` until
    ``riskflow.session.clear_scratch`` removes it.
    """
    folder = scratch_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
