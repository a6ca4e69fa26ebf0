"""Allowing and blocking URLs by rules on host and path.

Each URL is expanded into its host's suffixes and its path's prefixes. The
expressions meet the rules in an equi-join on the first bytes of their digest;
the full digest confirms a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.rows import packed, unpacked
from reachlens.sources.tables import read_table

#: Host, path and verdict of the rules in force.
RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
#: Verdict on a URL that no rule fits.
DEFAULT_VERDICT = "allow"
#: Hexadecimal digits of the digest on which expressions and rules are joined.
PREFIX_DIGITS = 8


def url_host(url: Column) -> Column:
    """The lower-case host: what follows the first "://" up to "/", "?", "#" or the end; else ""."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """The path: what follows the host up to "?", "#" or the end; else ""."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _digest(host: str | Column, path: str | Column) -> Column:
    return F.sha2(F.concat_ws("\n", host, path), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, url: str = "url", default: str = DEFAULT_VERDICT) -> DataFrame:
    """``urls`` with ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains if the URL's path starts with the rule's. The rule that is
    longest as text wins; among equally long ones that with the longer host,
    then "block". Without a fitting rule, ``rule`` is null and the verdict is
    ``default``.

    Null URLs and URLs without "://" have an empty host and path. Equal URLs are
    judged once and all their rows kept. Rules with nulls never fit.
    """
    rules = rules.select(F.col("host").alias("of_host"), F.col("path").alias("of_path"), F.col("verdict").alias("says"))
    rules = rules.dropna().distinct().withColumn("digest", _digest("of_host", "of_path"))
    rules = rules.withColumn("short", F.substring("digest", 1, PREFIX_DIGITS))
    # A path can match only at a length that some rule's path has; URLs are short, so these are few.
    lengths = sorted(r[0] for r in rules.select(F.length("of_path")).distinct().collect())

    base = urls.select(packed(urls), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    prefixes = F.array(*[F.substring("path", 1, n) for n in lengths]).cast("array<string>")
    expressions = (
        base.select("host", "path")
        .distinct()
        .select("host", "path", F.explode(suffixes).alias("suffix"))
        .select("host", "path", "suffix", F.explode(F.array_distinct(prefixes)).alias("prefix"))
        .withColumn("own", _digest("suffix", "prefix"))
        .select("host", "path", "own", F.substring("own", 1, PREFIX_DIGITS).alias("short"))
    )
    rank = F.struct(
        (F.length("of_host") + F.length("of_path")).alias("length"),
        F.length("of_host").alias("host_length"),
        F.col("says").alias("verdict"),
        F.concat("of_host", "of_path").alias("rule"),
    )
    best = (
        expressions.join(rules, "short")
        .where(F.col("own") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max(rank).alias("best"))
    )
    judged = base.join(best, ["host", "path"], "left")
    return unpacked(
        judged,
        urls.columns,
        host=F.col("host"),
        path=F.col("path"),
        rule=F.col("best")["rule"],
        verdict=F.coalesce(F.col("best")["verdict"], F.lit(default)),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The verdict of ``RULES`` on the URL of every row of ``pages``."""
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, tables_dir, "pages").select("page_id", "url"), rules).drop("url")
