"""The legacy CRM extract: incremental pull, stage codes, rejects and change application."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.operators.dedupe import keep_latest

# Legacy stage codes and the stage names they stand for.
STAGE_CODES = {
    "NEW": "new",
    "MQL": "mql",
    "SQL": "sql",
    "OPP": "opportunity",
    "WON": "closed_won",
    "LOST": "closed_lost",
}

NULL_LEAD_ID = "null_lead_id"
UNKNOWN_STAGE = "unknown_stage"


def strip_blanks(c: str | Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, r"^\s+|\s+$", "")


def extract_incremental(source: DataFrame, updated_col: str, since: datetime | str | Column) -> DataFrame:
    """Rows updated at or after ``since`` (inclusive, so chained runs miss nothing).

    ``source`` may be any DataFrame, including a JDBC read, where Spark
    pushes the comparison into the database query.
    """
    cutoff = since if isinstance(since, Column) else F.lit(since).cast("timestamp")
    return source.where(F.col(updated_col) >= cutoff)


def normalize_stages(df: DataFrame, code_col: str = "stage_code", note_col: str | None = "lead_note") -> DataFrame:
    """Add ``stage`` mapped from the raw code; trim the free-text note.

    Codes are compared after trimming and upper-casing, so codes differing
    only in case or surrounding blanks map alike.  Unknown, empty or null
    codes give a null stage.  The raw code is kept.
    """
    pairs = []
    for code, stage in STAGE_CODES.items():
        pairs += [F.lit(code), F.lit(stage)]
    stage = F.try_element_at(F.create_map(*pairs), F.upper(strip_blanks(code_col)))
    out = df.withColumn("stage", stage)
    if note_col and note_col in df.columns:
        out = out.withColumn(note_col, strip_blanks(note_col))
    return out


def split_valid_leads(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (lead id and normalized stage present) and rejects with a reason."""
    reason = (
        F.when(F.col("lead_id").isNull(), F.lit(NULL_LEAD_ID))
        .when(F.col("stage").isNull(), F.lit(UNKNOWN_STAGE))
    )
    tagged = df.withColumn("reject_reason", reason)
    valid = tagged.where(F.col("reject_reason").isNull()).drop("reject_reason")
    return valid, tagged.where(F.col("reject_reason").isNotNull())


HISTORY_KEY = ["lead_id", "stage", "stage_change_ts"]
HISTORY_COLUMNS = [
    "lead_id", "stage", "stage_change_ts", "campaign_id", "deal_value_usd", "owner_region", "lead_note",
    "last_updated_ts",
]

def change_order() -> list[Column]:
    """Which change wins a key: the latest update, then an update over an
    insert, then the greater deal value and note (nulls lowest); the last
    two columns only make the choice total."""
    return [
        F.col("last_updated_ts").desc_nulls_last(),
        (F.col("cdc_flag") == "U").desc_nulls_last(),
        F.col("deal_value_usd").desc_nulls_last(),
        F.col("lead_note").desc_nulls_last(),
        F.col("campaign_id").desc_nulls_last(),
        F.col("owner_region").desc_nulls_last(),
    ]


def apply_changes(changes: DataFrame, target: DataFrame | None = None) -> DataFrame:
    """Apply insert and update rows to a stage history, one row per lead, stage and time.

    An update for a key never inserted is inserted; nothing is deleted.
    With a ``target``, its rows compete with the changes under the same
    order, so applying increments one after another equals applying all at
    once.
    """
    rows = changes
    if target is not None:
        cols = [c for c in changes.columns if c in target.columns]
        if "cdc_flag" not in target.columns:
            target = target.withColumn("cdc_flag", F.lit(None).cast("string"))
            cols = cols if "cdc_flag" in cols else cols + ["cdc_flag"]
        rows = changes.select(*cols).unionByName(target.select(*cols))
    return keep_latest(rows, HISTORY_KEY, change_order())
