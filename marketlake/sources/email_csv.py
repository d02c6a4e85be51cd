"""The email engagement feed arrives as headered CSV text.

Each landed line is one row of ``email_lines`` (``source_file, line_no, line,
landed_at``).  Parsing is strict and explicit rather than left to a CSV
reader, because the feed's failure modes are per file (a header with columns
swapped would bind values to the wrong names) and per line (truncated lines,
unparseable times), and both must be kept for review rather than lost.

* A file is accepted only when its line 1 equals the registered header.
* Every non-empty line after line 1 is a data line: fields split at commas,
  a field wholly inside double quotes loses them, an empty field is null.
* A data line is malformed unless it has exactly six fields and its
  ``event_ts`` is null or a valid ``yyyy-MM-dd HH:mm:ss`` UTC time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.contracts import EMAIL, EMAIL_HEADER
from marketlake.sources.landed import distinct_records

HEADER_MISMATCH = "header_mismatch"
FIELD_COUNT = "field_count"
BAD_TIMESTAMP = "bad_timestamp"

_FIELD_COUNT = len(EMAIL.schema.fields)
_TS_SHAPE = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"


def _field(fields: Column, i: int) -> Column:
    raw = F.get(fields, i)
    unquoted = F.regexp_replace(raw, r'^"(.*)"$', "$1")
    return F.nullif(unquoted, F.lit(""))


def parse_utc_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null when it is not one."""
    shaped = text.rlike(_TS_SHAPE)
    parsed = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(shaped, parsed)


def file_headers(lines: DataFrame) -> DataFrame:
    """One row per landed file: its header, whether it is accepted, its data lines.

    ``lines`` must already hold one row per ``(source_file, line_no)``.
    """
    return (
        lines.groupBy("source_file")
        .agg(
            F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
            F.count(F.when((F.col("line_no") > 1) & (F.col("line") != ""), True)).alias("data_lines"),
            F.max("landed_at").alias("landed_at"),
        )
        .select(
            "source_file",
            "header",
            F.coalesce(F.col("header") == F.lit(EMAIL_HEADER), F.lit(False)).alias("accepted"),
            "data_lines",
            "landed_at",
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every data line with its parsed fields and a ``reason`` (null when loadable).

    Line 1 of each file is its verdict, joined to the others on
    ``source_file``.  Adaptive execution broadcasts the verdicts when they are
    small and splits a hot file's lines across tasks when they are not.
    """
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    verdict = lines.where("line_no = 1").select("source_file", (F.col("line") == F.lit(EMAIL_HEADER)).alias("accepted"))
    fields = F.split(F.col("line"), ",", -1)
    typed = [
        _field(F.col("_fields"), i).alias(f.name) if f.name != "event_ts" else _field(F.col("_fields"), i).alias("_event_ts_text")
        for i, f in enumerate(EMAIL.schema.fields)
    ]
    parsed = (
        data.join(verdict, "source_file", "left")
        .select("source_file", "line_no", "line", "landed_at", "accepted",
                fields.alias("_fields"))
        .select("*", F.size("_fields").alias("_n"), *typed)
        .withColumn("event_ts", parse_utc_timestamp(F.col("_event_ts_text")))
    )
    reason = (
        F.when(~F.coalesce(F.col("accepted"), F.lit(False)), F.lit(HEADER_MISMATCH))
        .when(F.col("_n") != _FIELD_COUNT, F.lit(FIELD_COUNT))
        .when(F.col("_event_ts_text").isNotNull() & F.col("event_ts").isNull(), F.lit(BAD_TIMESTAMP))
    )
    return parsed.withColumn("reason", reason).drop("_fields", "_n", "_event_ts_text", "accepted")


ROW_COLUMNS = EMAIL.columns + ["source_file", "line_no", "landed_at"]


@dataclass
class EmailParse:
    """The three views of one parse: files, typed rows and malformed lines."""

    files: DataFrame
    lines: DataFrame

    @property
    def rows(self) -> DataFrame:
        """Well-formed data lines of accepted files, typed."""
        return self.lines.where(F.col("reason").isNull()).select(*ROW_COLUMNS)

    @property
    def malformed(self) -> DataFrame:
        """Data lines that cannot be loaded, with the raw text and the reason."""
        return self.lines.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def parse_email_lines(email_lines: DataFrame) -> EmailParse:
    """Parse landed email CSV text (``source_file, line_no, line, landed_at``)."""
    lines = distinct_records(email_lines.select("source_file", "line_no", "line", "landed_at"))
    return EmailParse(files=file_headers(lines), lines=classify_lines(lines))
