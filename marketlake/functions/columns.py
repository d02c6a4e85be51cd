"""Reusable column expressions.

Everything here is a composition of ``pyspark.sql.functions`` so it stays in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_DT_PATTERN = r"dt=(\d{4}-\d{2}-\d{2})"


def landing_day(source_file: str | Column = "source_file") -> Column:
    """The landing day, the ``dt=YYYY-MM-DD`` folder in a landing path."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    return F.to_date(F.nullif(F.regexp_extract(c, _DT_PATTERN, 1), F.lit("")))


def utc_date(ts: str | Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def pipeline_run_id(feed: str, day: str | Column = "_ingest_date") -> Column:
    """Run id of a bronze load: the feed name, '-', and the day as yyyy-MM-dd."""
    d = F.col(day) if isinstance(day, str) else day
    return F.concat(F.lit(f"{feed}-"), F.date_format(d, "yyyy-MM-dd"))


def guarded_rate(numerator: str | Column, denominator: str | Column, scale: int) -> Column:
    """``round(numerator / max(denominator, 1), scale)``.

    A null denominator counts as 1 (``greatest`` skips nulls) and a null
    numerator gives null.  Spark's ``round`` is half up on the value's
    shortest decimal form.
    """
    n = F.col(numerator) if isinstance(numerator, str) else numerator
    d = F.col(denominator) if isinstance(denominator, str) else denominator
    return F.round(n.cast("double") / F.greatest(d, F.lit(1)).cast("double"), scale)


def pseudonym(salt: str, value: str | Column) -> Column:
    """Lower-case hex SHA-256 of the UTF-8 bytes of ``salt`` followed by ``value``."""
    v = F.col(value) if isinstance(value, str) else value
    return F.sha2(F.concat(F.lit(salt), v).cast("binary"), 256)
