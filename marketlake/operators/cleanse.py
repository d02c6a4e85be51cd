"""Row-level cleansing: null-key drops, business-day slices, pseudonyms and masking.

All are projections or filters built from Spark's own functions, so they
stay inside whole-stage code generation and push down where they can.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.functions import pseudonym


def drop_null_keys(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (a safety net behind the bronze quarantine)."""
    return df.dropna(subset=list(columns))


def day_slice(df: DataFrame, column: str, start: date | str, end: date | str | None = None) -> DataFrame:
    """Rows whose business day (UTC date of a timestamp, or the date itself) lies in ``[start, end]``.

    A date column is compared directly, so the bounds reach the Parquet scan
    as pushed filters; a timestamp column is compared as a half-open instant
    range, which pushes down as well.
    """
    end = start if end is None else end
    lo = F.lit(str(start)).cast("date")
    hi = F.lit(str(end)).cast("date")
    kind = dict(df.dtypes)[column]
    if kind == "date":
        return df.where(F.col(column).between(lo, hi))
    lo_ts = F.lit(f"{start} 00:00:00+00:00").cast("timestamp")
    hi_ts = F.lit(f"{end} 00:00:00+00:00").cast("timestamp") + F.expr("INTERVAL 1 DAY")
    return df.where((F.col(column) >= lo_ts) & (F.col(column) < hi_ts))


def pseudonymize(df: DataFrame, columns: Sequence[str], salt: str) -> DataFrame:
    """Replace each of ``columns`` by the salted SHA-256 of its value (null stays null).

    Equal values map to equal pseudonyms, so joins and distinct counts on the
    pseudonymised columns still work; the salt keeps them from being looked
    up in a table of hashed identifiers.
    """
    return df.withColumns({c: F.when(F.col(c).isNotNull(), pseudonym(salt, c)) for c in columns})


def mask_columns(df: DataFrame, columns: Sequence[str], keep_last: int = 0) -> DataFrame:
    """Mask each of ``columns``: letters become ``x``/``X``, digits ``n``, other characters stay.

    With ``keep_last`` the last characters are kept in the clear, as is
    usual for account or phone numbers.
    """
    out = {}
    for c in columns:
        col = F.col(c)
        if keep_last > 0:
            head = F.expr(f"substring({c}, 1, greatest(length({c}) - {keep_last}, 0))")
            tail = F.expr(f"substring({c}, greatest(length({c}) - {keep_last} + 1, 1))")
            out[c] = F.when(col.isNotNull(), F.concat(F.mask(head), tail))
        else:
            out[c] = F.mask(col)
    return df.withColumns(out)


__all__ = ["day_slice", "drop_null_keys", "mask_columns", "pseudonymize"]
