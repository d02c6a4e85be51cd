"""A Merkle manifest of a dataset: one digest that vouches for every row.

Each row is a leaf, the leaves of one tree stand in key order, and every two neighbours
become the digest of their digests until one is left, the tree's subroot. The subroots, in
order of the tree's name, become the root in the same way. A lone last node is hashed by
itself as long as others remain on its level.

Levels are strings: an aligned block of ``BLOCK`` nodes keeps each of its levels as one
string of hex digests, 64 characters each. Fixed-width substrings of 128 characters hash to
the parents, and the substrings beside a node are its siblings. The blocks' own roots are
the nodes of the next round, so a tree of any size takes a few rounds, each ``BLOCK`` times
smaller, and no task holds more than a block.

A row's ``path`` lists the siblings from the leaf to the root. With it :func:`folded`
recomputes the root from that one leaf, so a row can be checked without the others.

A null tree comes first and is a tree of its own; so does a null key in its tree. Rows with
equal keys are ordered by leaf. An empty table has no root and gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.staging import staged

LEVELS = 8
BLOCK = 1 << LEVELS

_LEVEL_STRINGS = f"""
aggregate(slice(sequence(1, {LEVELS}), 1, depth), array(array_join(nodes.leaf, '')), (levels, n) -> concat(levels, array(array_join(
    transform(sequence(0, int((length(levels[n - 1]) - 1) div 128)), i -> sha2(substring(levels[n - 1], 128 * i + 1, 128), 256)), ''))))
"""
_SIBLINGS = f"""
transform(slice(sequence(0, {LEVELS - 1}), 1, depth), n -> struct(
    if(shiftright(i, n) % 2 = 1, substring(levels[n], 64 * shiftright(i, n) - 63, 64), '') as left,
    if(shiftright(i, n) % 2 = 0, substring(levels[n], 64 * shiftright(i, n) + 65, 64), '') as right))
"""


def leaf_digest(*columns: Column) -> Column:
    """SHA-256 of the values, each with its length in bytes, a null as ``-``."""
    values = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]), 256)


def folded(leaf: Column, path: Column) -> Column:
    """The root that a leaf and its siblings give."""
    return F.aggregate(path, leaf, lambda node, x: F.sha2(F.concat(x["left"], node, x["right"]), 256))


def siblings(path: Column) -> Column:
    """The digests along a path as one string."""
    return F.array_join(F.transform(path, lambda x: F.concat(x["left"], x["right"])), "")


def _placed(nodes: DataFrame, order: list[str]) -> DataFrame:
    """Add ``place``, from 0 in each tree, and ``size``, the tree's number of nodes.

    Nodes are dealt by ranges, so a tree may span many tasks; the counts of the ranges
    before give each range its first place.
    """
    ranged = nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    ranged = staged(ranged.withColumn("row", F.monotonically_increasing_id()), "manifest-leaves").withColumn("part", F.shiftright("row", 33))
    parts = ranged.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("row").alias("first"))
    parts = parts.selectExpr("tree", "part", "sum(n) over (partition by tree order by part) - n - first as shift", "sum(n) over (partition by tree) as size")
    placed = ranged.join(staged(parts, "manifest-parts"), ["tree", "part"])
    return placed.withColumn("place", F.col("row") + F.col("shift")).drop("row", "part", "shift")


def _rooted_blocks(nodes: DataFrame) -> DataFrame:
    """Blocks of ``nodes`` with their ``levels``, the ``root`` of their tree and the siblings ``above`` them."""
    kept = [c for c in nodes.columns if c not in ("tree", "place", "size")]
    blocks = nodes.groupBy("tree", "size", F.shiftright("place", LEVELS).alias("block")).agg(F.array_sort(F.collect_list(F.struct("place", *kept))).alias("nodes"))
    depth = F.expr(f"if(size > {BLOCK}, {LEVELS}, if(size = 1, 0, length(bin(size - 1))))")
    blocks = blocks.withColumn("depth", depth).withColumn("levels", F.expr(_LEVEL_STRINGS))
    blocks = staged(blocks.withColumn("top", F.element_at("levels", -1)), "manifest-blocks")
    if blocks.where(f"size > {BLOCK}").isEmpty():
        return blocks.withColumnRenamed("top", "root").withColumn("above", F.expr("slice(array(struct('' as left, '' as right)), 1, 0)"))
    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), F.col("top").alias("leaf"), "block")
    upper = _members(_rooted_blocks(tops)).select("tree", "block", "root", F.col("path").alias("above"))
    return blocks.drop("top").join(staged(upper, "manifest-paths"), ["tree", "block"])


def _members(blocks: DataFrame) -> DataFrame:
    """``tree, root, path`` and the kept columns of every node."""
    kept = [f.name for f in blocks.schema["nodes"].dataType.elementType if f.name != "place"]
    with_path = F.expr(f"explode(transform(nodes, (x, i) -> struct(x as node, concat({_SIBLINGS}, above) as path)))").alias("m")
    return blocks.select("tree", "root", with_path).select("tree", "root", "m.path", *[F.col("m.node")[c].alias(c) for c in kept])


def merkle_manifest(rows: DataFrame, tree: str, key: str, leaf: Column, keep: dict[str, Column] | None = None) -> DataFrame:
    """``key, leaf, subroot, root, path`` for every row, and the columns of ``keep``."""
    # A name that is never null and sorts as the tree's own.
    name = F.coalesce(F.concat(F.lit(":"), F.col(tree).cast("string")), F.lit(""))
    extra = {f"kept_{c}": x for c, x in (keep or {}).items()}
    leaves = rows.select(name.alias("tree"), F.col(key).alias("key"), leaf.alias("leaf"), *[x.alias(c) for c, x in extra.items()])
    blocks = _rooted_blocks(_placed(leaves, ["key", "leaf"]))
    subroots = blocks.select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("root").alias("leaf")).distinct()
    tops = _members(_rooted_blocks(_placed(subroots, ["name"])))
    tops = tops.select(F.col("name").alias("tree"), F.col("leaf").alias("subroot"), F.col("root").alias("whole"), F.col("path").alias("last"))
    joined = blocks.join(staged(tops, "manifest-roots"), "tree")
    found = _members(joined.withColumns({"above": F.concat("above", "last"), "root": F.struct("subroot", "whole")}))
    return found.select(F.col("key").alias(key), "leaf", "root.subroot", F.col("root.whole").alias("root"), "path", *[F.col(f"kept_{c}").alias(c) for c in keep or {}])
