"""Attach campaign attributes to facts (a left lookup on the campaign dimension)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNATTRIBUTED = "unattributed"
UNKNOWN_CHANNEL = "unknown"

# Dimensions up to this many rows are broadcast; a campaign row is well under
# 1 KB, so the bound keeps the broadcast below a few hundred MB.
MAX_BROADCAST_ROWS = 500_000
# Salt buckets used when the dimension is too large to broadcast.
SALT_BUCKETS = 32


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``max_rows``, else unchanged."""
    return F.broadcast(df) if df.count() <= max_rows else df


def campaign_lookup(campaigns: DataFrame) -> DataFrame:
    """One row per campaign id with the two attributes enrichment uses.

    Should the dimension repeat a key, the greatest attributes win, so facts
    never multiply and the choice does not depend on row order.
    """
    return (
        campaigns.groupBy(F.col("campaign_id").alias("_cid"))
        .agg(F.max(F.struct("campaign_name", "channel_type")).alias("_attrs"))
        .select("_cid", F.col("_attrs.campaign_name").alias("_cname"),
                F.col("_attrs.channel_type").alias("_ctype"))
    )


def enrich_campaign(facts: DataFrame, campaigns: DataFrame, key: str,
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add ``campaign_name`` and ``channel_type`` looked up by ``key``.

    Lookup is exact.  A null key, a key absent from the dimension or a null
    attribute yields ``unattributed`` / ``unknown``.  Returns ``facts``
    unchanged when it has no ``key`` column.

    The dimension is broadcast after its row count is checked, so the hot
    campaign and the many rows without a campaign cost nothing extra.  Above
    the bound, facts with a null key skip the join and the rest join on
    ``(key, salt)`` against a dimension copied once per salt bucket, which
    spreads any single hot campaign over ``SALT_BUCKETS`` tasks.
    """
    if key not in facts.columns:
        return facts
    lookup = campaign_lookup(campaigns)
    out_cols = [F.col(c) for c in facts.columns]
    attrs = [
        F.coalesce(F.col("_cname"), F.lit(UNATTRIBUTED)).alias("campaign_name"),
        F.coalesce(F.col("_ctype"), F.lit(UNKNOWN_CHANNEL)).alias("channel_type"),
    ]
    if lookup.count() <= max_broadcast_rows:
        joined = facts.join(F.broadcast(lookup), F.col(key) == F.col("_cid"), "left")
        return joined.select(*out_cols, *attrs)

    keyed = facts.where(F.col(key).isNotNull())
    unkeyed = facts.where(F.col(key).isNull())
    salted_facts = keyed.withColumn("_salt", F.pmod(F.xxhash64(*facts.columns), F.lit(SALT_BUCKETS)))
    salted_dim = lookup.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(SALT_BUCKETS - 1))))
    joined = salted_facts.join(
        salted_dim, (F.col(key) == F.col("_cid")) & (salted_facts["_salt"] == salted_dim["_salt"]), "left"
    ).select(*out_cols, *attrs)
    no_key = unkeyed.select(*out_cols, F.lit(UNATTRIBUTED).alias("campaign_name"),
                            F.lit(UNKNOWN_CHANNEL).alias("channel_type"))
    return joined.unionByName(no_key)
