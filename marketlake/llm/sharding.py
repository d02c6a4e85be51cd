"""Weighted rendezvous sharding of stable record keys.

Every shard draws a score from the hash of (key, shard); the highest score takes the row.
A shard's draw does not depend on the other shards, so one more shard takes rows only
into itself, and weights set the expected shares. Rows with equal keys share a shard; a
null key is a key of its own. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The number of the shard, from 0, with the highest of the scores ``-weight / ln(draw)``."""
    if not weights or min(weights) <= 0:
        raise ValueError("weights must be positive, one for each shard")

    def score(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11).cast("double")
        draw = (bits + 0.5) / float(1 << 53)
        return F.struct((F.lit(-float(weight)) / F.log(draw)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(k, w) for k, w in enumerate(weights)]
    return (F.greatest(*scores) if len(scores) > 1 else scores[0])["shard"]


def assign_shards(rows: DataFrame, key: str, weights: Sequence[float], order: Sequence[str] = (), parts: int | None = None) -> DataFrame:
    """Add ``shard`` and ``slot``, the row's place in its shard, from 0 without gaps.

    Places are counted within (shard, key-hash part) and shifted by the sizes of the
    parts before, so no task holds a whole shard. ``parts`` defaults to the session's
    number of shuffle partitions. Columns named ``shard`` or ``slot`` are replaced.
    """
    parts = parts or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = rows.withColumn("shard", rendezvous_shard(F.col(key), weights))
    placed = placed.withColumn("__part", F.pmod(F.xxhash64(F.lit("slot"), F.col(key), *map(F.col, order)), F.lit(parts)).cast("int"))
    sizes = placed.groupBy("shard", "__part").count()
    # One row for each shard and part: its size does not depend on the data.
    before = sizes.selectExpr("shard", "__part", "sum(count) over (partition by shard order by __part) - count as __before")
    spot = F.expr(f"row_number() over (partition by shard, __part order by {', '.join(f'`{c}`' for c in (key, *order))})")
    return (
        placed.withColumn("__row", spot).join(F.broadcast(before), ["shard", "__part"])
        .withColumn("slot", F.col("__before") + F.col("__row") - 1).drop("__part", "__row", "__before")
    )
