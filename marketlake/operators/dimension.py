"""Type 1 upkeep of the campaign dimension: the latest change wins, no history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake.contracts import CAMPAIGN_SCHEMA
from marketlake.functions import utc_date
from marketlake.operators.dedupe import keep_latest

ATTRIBUTES = ["campaign_name", "channel_type", "budget_usd", "start_date", "end_date"]


def upsert_dimension(dim: DataFrame, changes: DataFrame, key: str = "campaign_id",
                     changed_at: str = "changed_at") -> DataFrame:
    """Apply type 1 changes to a dimension.

    A key without changes keeps its row.  Otherwise the row takes every
    column of its latest change, nulls included; a change for an unknown key
    inserts it.  Changes tied on time are ordered by their attributes with
    nulls first and the greatest wins, so exact repeats act once.
    """
    cols = [f.name for f in CAMPAIGN_SCHEMA.fields]
    current = dim.select(*cols, F.lit(0).alias("_is_change"), F.lit(None).cast("timestamp").alias("_at"))
    updates = changes.select(*cols, F.lit(1).alias("_is_change"), F.col(changed_at).alias("_at"))
    order = [F.col("_is_change").desc(), F.col("_at").desc_nulls_last()] + [
        F.col(c).desc_nulls_last() for c in ATTRIBUTES
    ]
    return keep_latest(current.unionByName(updates), [key], order).select(*cols)


def dimension_history(dim: DataFrame, changes: DataFrame) -> DataFrame:
    """The campaigns' attributes with the dates on which they held, both ends inclusive.

    The rows of ``dim`` hold from the beginning (``valid_from`` null).  The
    last change of a campaign on a UTC date holds from that date on, ties as
    in :func:`upsert_dimension`.  The rows without ``valid_to`` are the
    current dimension.
    """
    first = dim.select("campaign_id", F.lit(None).cast("date").alias("valid_from"), *ATTRIBUTES,
                       F.lit(None).cast("timestamp").alias("_at"))
    later = changes.select("campaign_id", utc_date("changed_at").alias("valid_from"), *ATTRIBUTES,
                           F.col("changed_at").alias("_at"))
    states = keep_latest(first.unionByName(later), ["campaign_id", "valid_from"], ["_at", *ATTRIBUTES])
    following = F.lead("valid_from").over(Window.partitionBy("campaign_id").orderBy(F.col("valid_from").asc_nulls_first()))
    return states.select("campaign_id", "valid_from", F.date_sub(following, 1).alias("valid_to"), *ATTRIBUTES)
