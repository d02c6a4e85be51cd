"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marketlake.session import new_workspace


def staged(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` once and read them back, so that later steps neither repeat the work nor depend on lost executors."""
    path = new_workspace(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
