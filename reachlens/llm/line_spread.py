"""Removing boilerplate lines that appear on many sites.

A line is boilerplate when it occurs on at least ``min_sites`` distinct sites.
Clean texts share short lines by chance, but hardly long ones: the longer a line,
the fewer sites are enough, down to ``long_min_sites``. Long lines are boilerplate
also if they occur ``min_sites`` times on any site.
HyperLogLog sketches of the sites, one per line hash, merge map-side; only
lines whose estimate is too close to the threshold for the sketch's error are
counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.rows import packed, unpacked
from reachlens.sources.tables import read_table, saved

#: Sites on which a line must occur to count as boilerplate.
MIN_SITES = 8
#: The same for lines of at least ``LONG_WORDS`` words.
LONG_MIN_SITES, LONG_WORDS = 2, 50
#: log2 of the sketch's buckets; its relative standard error is 1.04 / sqrt(2 ** LG_K).
LG_K = 10
#: Standard errors on either side of the threshold within which sites are counted exactly.
SIGMAS = 4

_KEY = ["h1", "h2"]
#: White space that a blank line can have, also from texts with Windows line ends.
_BLANK = " \t\r\v\f"


def _word_count(line: Column) -> Column:
    return F.size(F.split(F.btrim(line, F.lit(_BLANK)), r"\s+"))


def _least_sites(words: Column, min_sites: int, long_min_sites: int) -> Column:
    """Sites on which a line of so many words is boilerplate; it falls evenly, by at most one site for each word."""
    fewer = max(0, min_sites - long_min_sites)
    return min_sites - F.least(F.lit(fewer), F.floor(words * fewer / LONG_WORDS)).cast("int")


def boilerplate_lines(lines: DataFrame, min_sites: int = MIN_SITES, long_min_sites: int = LONG_MIN_SITES) -> DataFrame:
    """Keys of the lines that are boilerplate, with their first occurrence.

    ``lines`` has one row per line: ``doc, pos, site``, the line's key
    ``h1, h2`` and its number of ``words``. The result has the key, ``first``,
    the smallest (doc, pos), and ``is_rare``: on fewer than ``min_sites`` sites.
    """
    error = SIGMAS * 1.04 / (2**LG_K) ** 0.5
    least = _least_sites(F.col("words"), min_sites, long_min_sites)
    often = (F.col("words") >= LONG_WORDS) & (F.col("times") >= min_sites)
    spread = lines.groupBy(*_KEY).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", F.lit(LG_K))).alias("about"),
        F.min(F.struct("doc", "pos")).alias("first"),
        F.max("words").alias("words"),
        F.count("*").alias("times"),
    )
    spread = spread.select(*_KEY, "about", "first", least.alias("least"), often.alias("often"))
    spread = saved(spread.where(F.col("often") | (F.col("about") >= F.col("least") * (1 - error))), "line_spread")
    close_to = lambda sites: F.col("about").between(sites * (1 - error), sites * (1 + error))
    near = spread.where(close_to(F.col("least")) | close_to(F.lit(min_sites))).select(*_KEY)
    exact = (
        lines.join(near, _KEY, "left_semi")
        .select(*_KEY, "site")
        .distinct()
        .groupBy(*_KEY)
        .agg(F.count("*").alias("exactly"))
    )
    sites = F.coalesce("exactly", "about")
    found = spread.join(exact, _KEY, "left").where(F.col("often") | (sites >= F.col("least")))
    # Read back from files, Spark knows its size, and can split the frequent lines that are joined to it.
    return saved(found.select(*_KEY, "first", (sites < min_sites).alias("is_rare")), "boilerplate_lines")


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = MIN_SITES,
    doc_id: str = "doc_id",
    text: str = "text",
    site: str = "source",
    long_min_sites: int = LONG_MIN_SITES,
    copy_share: float | None = None,
) -> DataFrame:
    """``docs`` without the lines found on ``min_sites`` or more distinct sites.

    The longer a line, the fewer sites are enough. Lines of ``LONG_WORDS`` words
    or more go from ``long_min_sites`` sites on, and if they occur ``min_sites`` times on fewer sites. With ``copy_share``, a
    document that would lose more than this share of its text to lines on fewer
    than ``min_sites`` sites keeps them: it is a copy of another document, and
    what is left of it would no longer be found as one.

    The first occurrence of each such line, by document id and position, stays,
    so no content is lost from the corpus. Every row is kept with its other
    columns; ``n_lines`` (before) and ``n_removed`` are added or replaced.

    Null texts stay null and have no lines; blank lines are never removed; a
    null site counts as one site of its own; rows equal in id and text are
    treated alike. A document made only of boilerplate is left with an empty
    text. An empty table gives an empty table.
    """
    base = docs.select(
        packed(docs, [text]),
        F.struct(F.col(doc_id).alias("id"), F.xxhash64(text).alias("content")).alias("doc"),
        F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site"),
        F.split(text, "\n").alias("split"),
    )
    lines = (
        base.select("doc", "site", F.posexplode("split").alias("pos", "line"))
        .where(F.btrim("line", F.lit(_BLANK)) != "")
        .select("doc", "pos", "site", F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"), _word_count(F.col("line")).alias("words"))
    )
    removed = (
        lines.join(boilerplate_lines(lines, min_sites, long_min_sites), _KEY)
        .where(F.struct("doc", "pos") != F.col("first"))
        .groupBy(F.col("doc").alias("of"))
        .agg(F.collect_set("pos").alias("gone"), F.collect_set(F.when(F.col("is_rare"), F.col("pos"))).alias("rare"))
    )
    # "split" is made below this join, so looking up a line doesn't split the text again.
    joined = base.drop("site").join(removed, F.col("doc").eqNullSafe(F.col("of")), "left")
    if copy_share is not None:
        chars = F.aggregate("rare", F.lit(0), lambda total, i: total + F.length(F.get("split", i)))
        whole = F.aggregate("split", F.lit(0), lambda total, line: total + F.length(line))
        spared = F.when(chars > copy_share * whole, F.array_except("gone", "rare")).otherwise(F.col("gone"))
        joined = joined.withColumn("gone", F.when(F.size("rare") > 0, spared).otherwise(F.col("gone")))
    every = F.sequence(F.lit(0), F.size("split") - 1)
    left = F.transform(F.array_except(every, "gone"), lambda i: F.get("split", i))
    return unpacked(
        joined,
        docs.columns,
        **{
            text: F.array_join(F.when(F.col("gone").isNull(), F.col("split")).otherwise(left), "\n"),
            "n_lines": F.when(F.col("split").isNull(), 0).otherwise(F.size("split")).cast("long"),
            "n_removed": F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone")).cast("long"),
        },
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` without cross-site boilerplate lines, one row per document."""
    return remove_boilerplate(read_table(spark, tables_dir, "documents"))
