"""Keep the newest delivery of each natural key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.contracts import LATEST_FIRST
from marketlake.session import new_workspace

# Up to this many repeated keys are sent to every task, a few tens of bytes each.
MAX_REPEATED_KEYS = 4_000_000


def newest_first(order_by: Sequence[str | Column] = LATEST_FIRST) -> list[Column]:
    return [F.col(c).desc_nulls_last() if isinstance(c, str) else c for c in order_by]


def keep_latest(df: DataFrame, keys: Sequence[str],
                order_by: Sequence[str | Column] = LATEST_FIRST) -> DataFrame:
    """One row per key: the first row under ``order_by`` (column names sort descending).

    The default order is latest ``landed_at``, then greatest ``source_file``,
    then greatest ``line_no``; those three identify a record, so the survivor
    never depends on input order.  Filtering ``row_number() == 1`` lets
    Catalyst insert a partial group limit before the shuffle, so a hot key
    sends at most one row per map task across the network.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first(order_by))
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def split_repeated(df: DataFrame, keys: Sequence[str], max_repeated: int = MAX_REPEATED_KEYS) -> tuple[DataFrame, DataFrame]:
    """The rows whose key occurs once, where they lie, and the rows that may share theirs.

    Most keys of a feed arrive once.  A hash of each key is counted first, so
    that only the rows whose hash repeats need to be shuffled afterwards.  If
    more than ``max_repeated`` hashes do, all rows count as repeated.  ``df``
    is read several times and should be stored or cached.
    """
    spark, key = df.sparkSession, F.xxhash64(*keys)
    stored = new_workspace(spark, "repeated-keys")
    df.groupBy(key.alias("_key")).count().where("count > 1").select("_key").write.parquet(stored)
    repeated = spark.read.schema("_key long").parquet(stored)
    if repeated.count() > max_repeated:
        return df.where(F.lit(False)), df
    rows, repeated = df.withColumn("_key", key), F.broadcast(repeated)
    return tuple(rows.join(repeated, "_key", how).select(*df.columns) for how in ("left_anti", "left_semi"))


def keep_latest_stored(df: DataFrame, keys: Sequence[str], part_col: str,
                       order_by: Sequence[str | Column] = LATEST_FIRST) -> DataFrame:
    """:func:`keep_latest` for stored rows: only rows whose key may repeat leave their task.

    Rows read from a table partitioned by ``part_col`` thus stay gathered by
    it, and the survivors among the others are gathered again.
    """
    once, repeated = split_repeated(df, keys)
    return once.unionByName(keep_latest(repeated, keys, order_by).hint("rebalance", part_col))


def mark_latest(df: DataFrame, keys: Sequence[str], name: str = "_is_latest",
                order_by: Sequence[str | Column] = LATEST_FIRST) -> DataFrame:
    """Every row, with a boolean saying whether it survives :func:`keep_latest`."""
    w = Window.partitionBy(*keys).orderBy(*newest_first(order_by))
    return df.withColumn(name, F.row_number().over(w) == 1)
