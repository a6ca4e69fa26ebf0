"""Jobs over the latest version of each post: cleaning, and how campaigns and creators perform."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators import trends
from reachlens.operators.lookup import bounded_lookup
from reachlens.operators.merge import latest_versions
from reachlens.plans.tables import delivered_posts
from reachlens.schema import INTERACTIONS, SEGMENT
from reachlens.sources import named_tables, tables

PLATFORMS = ["Facebook", "Instagram", "Twitter", "LinkedIn"]
POST_TYPES = ["Image", "Video", "Link"]
COUNTS = [*INTERACTIONS, "impressions", "reach"]


def canonical(value: str, names: list[str]) -> Column:
    """``value`` without outer white space, in the spelling of ``names`` if it is one of them; null if empty.

    White space is of any Unicode kind; only the case of A to Z is ignored.
    """
    bare = F.regexp_replace(value, r"(?U)\A\s+|\s+\z", "")
    lower = F.translate(bare, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    spelling = F.when(bare == "", None)
    for name in names:
        spelling = spelling.when(lower == name.lower(), name)
    return spelling.otherwise(bare)


def clean_posts(posts: DataFrame) -> DataFrame:
    """One spelling per listed platform and post type, and ``problem`` for posts with a count below 0."""
    negative = F.lit(False)
    for count in COUNTS:
        negative = negative | F.coalesce(F.col(count) < 0, F.lit(False))
    return posts.select(
        "post_id",
        canonical("platform", PLATFORMS).alias("platform"),
        canonical("post_type", POST_TYPES).alias("post_type"),
        *COUNTS,
        F.when(negative, "negative count").alias("problem"),
    )


def clean_current_posts(spark: SparkSession, tables_dir: str, store: str = named_tables.STORE) -> DataFrame:
    """Every current post, cleaned for analysis by segment.

    Posts without a problem are kept as table ``clean_posts`` of ``store``,
    the others as ``quarantined_posts``; both are returned.
    """
    posts = tables.saved(clean_posts(latest_versions(delivered_posts(spark, tables_dir))), "cleaned_posts")
    clean = named_tables.write_table(spark, posts.where(F.col("problem").isNull()), store, "clean_posts")
    others = named_tables.write_table(spark, posts.where(F.col("problem").isNotNull()), store, "quarantined_posts")
    return clean.unionByName(others)


def with_lift(posts: DataFrame) -> DataFrame:
    """``posts`` with ``is_trending`` and ``lift``, the log reach beyond the segment's mean.

    Segment means and thresholds are small tables joined to the posts, so posts
    aren't shuffled for them.
    """
    means = bounded_lookup(posts.groupBy(*SEGMENT).agg(F.avg("reach_log").alias("segment_mean")))
    measured = trends.trending(posts, "reach_log").join(means, SEGMENT, "left")
    return measured.withColumn("lift", F.col("reach_log") - F.col("segment_mean")).drop("segment_mean")


def campaign_creator_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per campaign and per creator: posts, trending posts, lift over the segment's mean log reach, engagement rate.

    Groups are aggregated before the shuffle, so a creator with a large share of
    all posts is no burden.
    """
    columns = ["post_id", *SEGMENT, *INTERACTIONS, "reach", "campaign_id", "influencer_id", "loaded_at", "batch_id"]
    posts = latest_versions(tables.raw_posts(spark, tables_dir).select(*columns)).select(
        *SEGMENT,
        "campaign_id",
        "influencer_id",
        fx.log_target("reach").alias("reach_log"),
        F.when(F.col("reach") >= 0, fx.engagement_rate()).alias("engagement_rate"),
    )
    measured = with_lift(tables.saved(posts, "current_posts"))
    groups = F.array(
        F.struct(F.lit("campaign").alias("kind"), F.col("campaign_id").alias("id")),
        F.struct(F.lit("influencer").alias("kind"), F.col("influencer_id").alias("id")),
    )
    grouped = measured.select("*", F.inline(groups)).where(F.col("id").isNotNull()).groupBy("kind", "id")
    return grouped.agg(
        F.count("*").alias("n_posts"),
        F.sum("is_trending").alias("n_trending"),
        F.avg("lift").alias("mean_lift"),
        F.avg("engagement_rate").alias("mean_engagement_rate"),
    )
