"""Mixing sources to target weights under a token budget.

Documents hang below a tree, by default domain, language and source. The
budget flows from the root to the leaves by weight. A child never gets more
than its documents can supply in ``max_epochs`` passes; what it can't use goes
to its siblings, and to the siblings of its ancestors only when the whole
branch is exhausted. Each leaf then gives whole passes over its documents and
a prefix of one more, in an order shuffled by seed and pass.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.llm.rows import packed, unpacked
from reachlens.operators.lookup import one_row
from reachlens.sources.tables import read_table, saved

#: Target shares of the corpus mix: by form of text, then by language; sources by size.
WEIGHTS = {"domain": {"long": 0.6, "short": 0.4}, "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}}
#: Texts of as many characters or more belong to the domain "long".
LONG_FORM = 2000
#: Share of the tokens at hand that the mix takes.
BUDGET_SHARE = 0.8
#: Power of a branch's size that is its weight where a level has no target weights.
SIZE_POWER = 0.7
#: Documents in a slice of a leaf; the slice that holds the cut is the only one to be ranked.
SLICE_DOCS = 1000


def token_estimate(text: str) -> Column:
    """Tokens of a text, taken as a quarter of its UTF-8 bytes, rounded up."""
    return F.ceil(F.coalesce(F.octet_length(text), F.lit(0)) / 4).cast("long")


def text_domain(text: str) -> Column:
    """The form of a text: "long" or "short"."""
    return F.when(F.length(text) >= LONG_FORM, "long").otherwise("short")


def _weight(level: str, weights: Mapping[str, float] | None) -> Column:
    if not weights:
        return F.pow("supply", F.lit(SIZE_POWER))
    given = F.create_map(*[F.lit(x) for pair in weights.items() for x in pair])
    return F.coalesce(F.try_element_at(given, F.col(level)), F.lit(min(weights.values()))).cast("double")


def leaf_budgets(
    leaves: DataFrame,
    levels: list[str],
    weights: Mapping[str, Mapping[str, float]],
    budget: float | None,
    share: float = BUDGET_SHARE,
    max_epochs: int = 1,
) -> DataFrame:
    """``leaves`` (the levels and ``supply``) with ``budget``, the tokens each leaf gives.

    Among the children of a node, in ascending order of capacity per weight, a
    child is exhausted if the rest of the node's budget, shared by weight among
    it and those after it, covers its capacity. The others share what is left.
    """
    at_hand = one_row(leaves.agg(F.sum("supply").alias("supply")))["supply"] or 0
    root = min(float(at_hand * share if budget is None else budget), float(at_hand * max_epochs))
    nodes = None
    for depth, level in enumerate(levels):
        above = levels[:depth]
        children = leaves.groupBy(*levels[: depth + 1]).agg(F.sum("supply").cast("double").alias("supply"))
        children = children.withColumn("capacity", F.col("supply") * max_epochs)
        children = children.withColumn("weight", _weight(level, weights.get(level)))
        children = children.withColumn("budget", F.lit(root)) if nodes is None else children.join(nodes, above)
        siblings = Window.partitionBy(*above)
        ordered = siblings.orderBy(F.try_divide("capacity", "weight").asc_nulls_last(), level)
        before = ordered.rowsBetween(Window.unboundedPreceding, -1)
        after = ordered.rowsBetween(Window.currentRow, Window.unboundedFollowing)
        children = (
            children.withColumn("left", F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0.0)))
            .withColumn("rate", F.greatest(F.lit(0.0), F.try_divide("left", F.sum("weight").over(after))))
            .withColumn("full", F.col("rate") * F.col("weight") >= F.col("capacity"))
        )
        # Of the children that aren't exhausted, the first has the highest rate, which holds for them all.
        highest = F.max(F.when(~F.col("full"), F.col("rate"))).over(siblings)
        children = children.withColumn("shared_rate", highest)
        nodes = children.select(
            *levels[: depth + 1],
            F.when(F.col("full"), F.col("capacity"))
            .otherwise(F.least("capacity", F.col("shared_rate") * F.col("weight")))
            .alias("budget"),
        )
    return leaves.join(nodes, levels)


def mix_documents(
    docs: DataFrame,
    levels: Mapping[str, Column],
    weights: Mapping[str, Mapping[str, float]],
    tokens: Column,
    budget: int | None = None,
    share: float = BUDGET_SHARE,
    max_epochs: int = 1,
    seed: int = 0,
    doc_id: str = "doc_id",
) -> DataFrame:
    """The documents of the mix, with ``n_tokens`` and ``copies``, the passes that take each.

    ``levels`` names the tree's levels from the root down and gives their value
    for a document; ``weights`` holds target weights by level and value. A value
    without one gets the level's smallest; a level without any is weighed by
    size. The mix takes ``budget`` tokens, or ``share`` of those at hand.

    A null level counts as a value of its own, "". Documents without tokens (null
    or empty texts) are taken with any pass that reaches them. Rows equal in id
    are taken or left together. An empty table gives an empty table.
    """
    names = list(levels)
    keys = [f"level{i}" for i in range(len(names))]
    targets = {key: weights.get(name, {}) for key, name in zip(keys, names)}
    base = docs.select(
        packed(docs),
        *[F.coalesce(value.cast("string"), F.lit("")).alias(key) for key, value in zip(keys, levels.values())],
        tokens.alias("tokens"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("ticket"),
    )
    narrow = saved(base.drop("row"), "mix_tokens")
    leaves = narrow.groupBy(*keys).agg(F.sum("tokens").alias("supply"), F.count("*").alias("docs"))
    leaves = saved(leaves, "mix_supply")
    passes = F.when(F.col("supply") == 0, 1).otherwise(F.floor(F.try_divide("budget", "supply") + 1e-9)).cast("int")
    leaves = saved(
        leaf_budgets(leaves, keys, targets, budget, share, max_epochs).select(
            *keys,
            passes.alias("passes"),
            (F.col("budget") - passes * F.col("supply")).alias("rest"),
            F.ceil(F.col("docs") / SLICE_DOCS).alias("slices"),
        ),
        "mix_leaves",
    )
    place = F.xxhash64("ticket", "passes")
    ranked = narrow.join(leaves, keys).select(
        *keys, "tokens", "rest", place.alias("place"), F.pmod(F.shiftright(place, 20), F.col("slices")).alias("slice")
    )
    sizes = ranked.groupBy(*keys, "slice").agg(F.sum("tokens").alias("size"), F.first("rest").alias("rest"))
    earlier = Window.partitionBy(*keys).orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        sizes.withColumn("before", F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .where((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("size") > F.col("rest")))
        .select(*keys, "slice", "before")
    )
    cut = saved(cut, "mix_cuts")
    inside = Window.partitionBy(*keys, "slice").orderBy("place")
    last = (
        ranked.join(cut, [*keys, "slice"])
        .withColumn("until", F.col("before") + F.sum("tokens").over(inside))
        .groupBy(*keys, F.col("slice").alias("cut_slice"))
        # The document at the boundary is taken if more than half of it fits.
        .agg(F.max(F.when(F.col("until") - F.col("tokens") / 2 <= F.col("rest"), F.col("place"))).alias("cut_place"))
    )
    plan = saved(leaves.drop("rest").join(last, keys, "left"), "mix_plan")
    slice_of = F.pmod(F.shiftright(place, 20), F.col("slices"))
    taken = (slice_of < F.col("cut_slice")) | ((slice_of == F.col("cut_slice")) & (place <= F.col("cut_place")))
    copies = F.col("passes") + F.coalesce(taken, F.lit(False)).cast("int")
    mixed = base.join(plan, keys).withColumn("copies", copies).where(F.col("copies") > 0)
    return unpacked(mixed, docs.columns, n_tokens=F.col("tokens"), copies=F.col("copies"))


def mixed_corpus(spark: SparkSession, tables_dir: str, max_epochs: int = 4) -> DataFrame:
    """``documents`` mixed to ``WEIGHTS`` by domain, language and source."""
    return mix_corpus(read_table(spark, tables_dir, "documents"), max_epochs)


def mix_corpus(docs: DataFrame, max_epochs: int = 1) -> DataFrame:
    """``docs`` (columns text, lang and source) mixed to ``WEIGHTS``."""
    levels = {"domain": text_domain("text"), "lang": F.col("lang"), "source": F.col("source")}
    return mix_documents(docs, levels, WEIGHTS, token_estimate("text"), max_epochs=max_epochs)
