"""Parameters derived from the data, for runs that are not given explicit ones.

Each helper runs one small aggregate and brings back a single row.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.contracts import ADS, CRM, EMAIL, WEB
from marketlake.functions import landing_day
from marketlake.sources.landed import read_table

_LANDED = [ADS.landed_table, WEB.landed_table, CRM.landed_table, EMAIL.landed_table]


def _landing(spark: SparkSession, root: str) -> DataFrame:
    frames = [read_table(spark, root, t).select("source_file", "line_no", "landed_at") for t in _LANDED]
    return reduce(DataFrame.unionByName, frames)


def last_landing(spark: SparkSession, root: str, table: str | None = None) -> datetime:
    """The latest ``landed_at`` of one landed table, or of all four feeds."""
    df = _landing(spark, root) if table is None else read_table(spark, root, table)
    return df.agg(F.max("landed_at")).first()[0]


def landing_span(spark: SparkSession, root: str, table: str) -> tuple[datetime, datetime]:
    row = read_table(spark, root, table).agg(F.min("landed_at"), F.max("landed_at")).first()
    return row[0], row[1]


def midpoint(a: datetime, b: datetime) -> datetime:
    return a + (b - a) / 2


def busiest_landing_day(spark: SparkSession, root: str) -> date:
    """The landing day that received the most landed lines across the four feeds."""
    row = (
        _landing(spark, root).groupBy(landing_day("source_file").alias("d")).count()
        .orderBy(F.col("count").desc(), F.col("d").desc()).first()
    )
    return row["d"]


def earliest_landing_day(spark: SparkSession, root: str, table: str) -> date:
    return read_table(spark, root, table).agg(F.min(landing_day("source_file"))).first()[0]


def crm_latest_update(spark: SparkSession, root: str) -> datetime:
    return read_table(spark, root, "crm_extract").agg(F.max("last_updated_ts")).first()[0]


def crm_cutoff(spark: SparkSession, root: str, window: timedelta = timedelta(days=30)) -> datetime:
    """A pull cutoff: the window before the latest legacy update."""
    latest = read_table(spark, root, "crm_extract").agg(F.max("last_updated_ts")).first()[0]
    return latest - window
