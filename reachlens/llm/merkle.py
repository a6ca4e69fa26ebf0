"""A Merkle manifest of a dataset: one root hash, and for each row the proof that it belongs to it.

Rows are ranked within their group, and the binary digits of the rank say where
a row stands in the group's tree. The lowest digits address a row inside a block
of bounded size. A block has a task's worth of rows at most and is rolled up by
grouping its digits away one after the other: each step hashes the nodes that
differ in this digit only, and nests them as structs in their parent. Unfolding
the nested structs of a block then gives the proofs of all its rows. The blocks'
own hashes are the rows of the next tier, and the groups' roots, ranked by
group, form a last tree with the root of the dataset.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.rows import packed, unpacked
from reachlens.sources.tables import saved

#: Binary digits inside a block, which so has up to 1024 rows.
DIGITS = 10
_STEPS = "array<struct<before: string, after: string>>"


def leaf_hash(*columns: Column) -> Column:
    """SHA-256, in hexadecimal, of a row's values, each with its length in bytes in front; nulls are "-"."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(
        F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t)) for t in texts]), 256
    )


def folded_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from ``leaf`` and its proof; it equals the dataset's if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all hashes of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _ranked(rows: DataFrame) -> DataFrame:
    """``rows`` (tree, key, hash, item) with ``at``, their place in the order of ``key`` in their tree, and the tree's ``size``.

    Rows are sorted in ranges; the rows of each tree in each range are counted,
    so no tree needs a task of its own.
    """
    order = ["tree", "key", "hash"]
    ranges = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ranges = saved(ranges.select("tree", "hash", "item", F.monotonically_increasing_id().alias("place")), "merkle_rows")
    part = F.shiftright("place", 33).alias("part")
    counts = ranges.groupBy("tree", part).agg(F.min("place").alias("first"), F.count("*").alias("n"))
    whole = Window.partitionBy("tree")
    before = F.sum("n").over(whole.orderBy("part")) - F.col("n") - F.col("first")
    shifts = saved(counts.select("tree", "part", before.alias("shift"), F.sum("n").over(whole).alias("size")), "merkle_ranges")
    placed = ranges.withColumn("part", part).join(shifts, ["tree", "part"])
    return placed.select("tree", "size", (F.col("place") + F.col("shift")).alias("at"), "hash", "item")


def _goes_on(digit: int) -> Column:
    """Whether the tree has more than one node left when ``digit`` is grouped away."""
    return F.col("size") > (1 << digit)


def _blocks(rows: DataFrame) -> DataFrame:
    """Rows (tree, size, at, hash, item) rolled up to one ``node`` for each block."""
    digits = [F.shiftright("at", i).bitwiseAND(1).alias(f"digit{i}") for i in range(DIGITS)]
    nodes = rows.select("tree", "size", F.shiftright("at", DIGITS).alias("block"), *digits, F.struct("hash", "item").alias("node"))
    nodes = nodes.repartition("tree", "size", "block")
    for i in range(DIGITS):
        keys = ["tree", "size", "block", *[f"digit{j}" for j in reversed(range(i + 1, DIGITS))]]
        child = lambda digit: F.any_value(F.when(F.col(f"digit{i}") == digit, F.col("node")), F.lit(True))
        nodes = nodes.groupBy(*keys).agg(F.array_compact(F.array(child(0), child(1))).alias("nodes"))
        joined = F.sha2(F.array_join(F.col("nodes")["hash"], ""), 256)
        rolled = F.when(_goes_on(i), joined).otherwise(F.col("nodes")[0]["hash"])
        nodes = nodes.select(*keys, F.struct(rolled.alias("hash"), "nodes").alias("node"))
    return saved(nodes, "merkle_blocks")


def _tiers(rows: DataFrame) -> list[DataFrame]:
    """Blocks of ranked rows, blocks of these blocks, and so on; the last has one block for each tree."""
    tiers = [_blocks(rows)]
    while (tiers[-1].agg(F.max("block")).first()[0] or 0) > 0:
        size = F.shiftright(F.col("size") - 1, DIGITS) + 1
        upper = tiers[-1].select("tree", size.alias("size"), F.col("block").alias("at"), "node.hash", F.struct("block").alias("item"))
        tiers.append(_blocks(upper))
    return tiers


def _unfolded(node: Column, above: Column, digit: int = DIGITS - 1) -> Column:
    """The items below ``node`` with their proofs, which end with the steps ``above``."""
    if digit < 0:
        return F.array(F.struct(node["item"].alias("item"), above.alias("proof")))

    def below(child: Column, place: Column) -> Column:
        sibling = lambda i: F.coalesce(F.get(node["nodes"], F.lit(i))["hash"], F.lit(""))
        before, after = F.when(place == 1, sibling(0)).otherwise(""), F.when(place == 0, sibling(1)).otherwise("")
        step = F.when(_goes_on(digit), F.array(F.struct(before.alias("before"), after.alias("after")))).otherwise(F.array().cast(_STEPS))
        # "above" stands here once only, or the expression would double with each digit.
        return _unfolded(child, F.concat(step, above), digit - 1)

    return F.flatten(F.transform(node["nodes"], below))


def _proofs(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """``tree``, ``top``, ``item`` and ``proof`` of each row below the tiers; ``above`` has the trees' own proofs."""

    def down(upper: DataFrame, tier: DataFrame) -> DataFrame:
        upper = saved(upper.select("tree", "top", F.col("item.block").alias("block"), F.col("proof").alias("above")), "merkle_proofs")
        each = F.inline(_unfolded(F.col("node"), F.col("above")))
        return tier.join(upper, ["tree", "block"]).select("tree", "top", each)

    return reduce(down, reversed(tiers), above)


def add_proofs(leaves: DataFrame, group: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``leaves`` with ``subroot`` (the root of their group), ``root`` (that of all groups) and ``proof``.

    Of each group, the rows stand in the order of ``order``. While several nodes
    are left, every two of them in a row, at the end perhaps a single one, give
    way to the SHA-256 of their hashes; the groups' roots, in the order of the
    groups, are then treated alike. ``proof`` lists for each such step which
    hashes come before and after the row's own one.

    All columns of ``leaves`` travel through the tree, so it should hold ids and
    hashes, not texts. A null group is one of its own and the first; null values
    of ``order`` come first; rows equal in it are ordered by hash. Repeated rows
    are kept and have proofs of their own. An empty table gives an empty table.
    """
    rows = leaves.select(
        F.struct(F.col(group).alias("group")).alias("tree"), F.col(order).alias("key"), F.col(leaf).alias("hash"), packed(leaves).alias("item")
    )
    tiers = _tiers(_ranked(rows))
    tops = tiers[-1].select(F.lit(0).alias("tree"), F.col("tree").alias("key"), "node.hash", F.struct("tree", "node.hash").alias("item"))
    upper = _tiers(_ranked(tops))
    root = upper[-1].select("tree", F.col("node.hash").alias("top"), F.struct("block").alias("item"), F.array().cast(_STEPS).alias("proof"))
    groups = _proofs(upper, root).select(
        F.col("item.tree").alias("tree"),
        F.struct(F.col("item.hash").alias("subroot"), F.col("top").alias("root")).alias("top"),
        F.struct(F.lit(0).cast("long").alias("block")).alias("item"),
        "proof",
    )
    found = _proofs(tiers, groups).select(F.col("item").alias("row"), "top", "proof")
    return unpacked(found, leaves.columns, subroot=F.col("top.subroot"), root=F.col("top.root"), proof=F.col("proof"))
