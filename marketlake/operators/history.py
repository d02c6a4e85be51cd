"""Point-in-time views over append-only landed history.

Plain Parquet has no table versions, so the landing history itself serves
as the version log: every delivery of a key is a version, ordered by
``landed_at, source_file, line_no``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake.contracts import LATEST_FIRST
from marketlake.operators.dedupe import keep_latest


def _ts(value: datetime | str | Column) -> Column:
    return value if isinstance(value, Column) else F.lit(value).cast("timestamp")


def snapshot_as_of(history: DataFrame, keys: Sequence[str], as_of: datetime | str | Column,
                   time_col: str = "landed_at") -> DataFrame:
    """The table as it stood at ``as_of``: newest version per key among versions landed by then."""
    return keep_latest(history.where(F.col(time_col) <= _ts(as_of)), keys)


def snapshot_diff(newer: DataFrame, older: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct rows of ``newer`` whose values do not occur in ``older`` (nulls equal).

    Inserts and changes are reported; deletions are not.
    """
    return newer.select(*columns).subtract(older.select(*columns))


def expire_versions(history: DataFrame, keys: Sequence[str], as_of: datetime | str | Column,
                    retain_hours: float = 720, order_by: Sequence[str] = LATEST_FIRST) -> DataFrame:
    """``history`` with an ``_expired`` flag per version.

    A version expires when the next version of its key landed before
    ``as_of - retain_hours``; the newest version of a key never expires,
    however old.  Snapshots at any time inside the window are unchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order_by])
    cutoff = _ts(as_of) - F.make_interval(secs=F.lit(float(retain_hours) * 3600.0))
    nxt = F.lead(order_by[0]).over(w)
    return history.withColumn("_expired", F.coalesce(nxt < cutoff, F.lit(False)))


def reconcile(left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str],
              names: tuple[str, str] = ("left", "right")) -> DataFrame:
    """Compare pre-aggregated measures of two sides per key (full outer, null-safe keys)."""
    lhs = left.select(*keys, *[F.col(m).alias(f"{names[0]}_{m}") for m in measures])
    rhs = right.select(*keys, *[F.col(m).alias(f"{names[1]}_{m}") for m in measures])
    cond = [lhs[k].eqNullSafe(rhs[k]) for k in keys]
    joined = lhs.join(rhs, cond, "full_outer")
    key_cols = [F.coalesce(lhs[k], rhs[k]).alias(k) for k in keys]
    rest = [c for c in joined.columns if c not in keys]
    return joined.select(*key_cols, *rest)


def recent_history(log: DataFrame, n: int = 5, table_col: str = "table",
                   order_col: str = "version") -> DataFrame:
    """The ``n`` most recent operations per table (a top-n report)."""
    w = Window.partitionBy(table_col).orderBy(F.col(order_col).desc())
    return log.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= n).drop("_rank")
