"""How posts grow between deliveries, and how hashtags fare month by month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators.merge import latest_versions
from reachlens.plans.current_posts import with_lift
from reachlens.plans.tables import delivered_posts
from reachlens.schema import INTERACTIONS, SEGMENT
from reachlens.sources import tables

#: A "#" that follows no word, then word characters with a letter among them.
HASHTAG = r"(?<![\p{L}\p{M}\p{Nd}_&])#([\p{M}\p{Nd}_]*+\p{L}[\p{L}\p{M}\p{Nd}_]*+)"


def hashtags(caption: str | Column) -> Column:
    """The different hashtags of a caption, in lower case and without the sign."""
    return F.array_distinct(F.transform(F.regexp_extract_all(fx.col(caption), F.lit(HASHTAG), 1), F.lower))


def _days_between(before: str, after: str) -> Column:
    """Days with fractions between two wall-clock times, whatever the session's time zone."""

    def micros(time: str) -> Column:
        second = F.expr(f"extract(SECOND FROM `{time}`)") * 1_000_000
        return (F.hour(time) * 3600 + F.minute(time) * 60).cast("long") * 1_000_000 + second.cast("long")

    return F.datediff(after, before) + (micros(after) - micros(before)) / F.lit(86_400e6)


def post_growth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each delivery of a post added to its interactions and reach since the one before.

    Gains are null where a count is missing or negative; ``shrunk`` marks
    deliveries in which a count fell. Copies within a delivery count once.
    """
    counts = [*INTERACTIONS, "reach"]
    versions = delivered_posts(spark, tables_dir).select("post_id", "batch_id", "loaded_at", *counts)
    versions = versions.dropDuplicates(["post_id", "batch_id"])
    order = Window.partitionBy("post_id").orderBy("loaded_at", "batch_id")
    valid = versions.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in counts})
    before = valid.withColumns({f"previous_{c}": F.lag(c).over(order) for c in ["batch_id", "loaded_at", *counts]})
    gains = {f"{c}_gain": F.col(c) - F.col(f"previous_{c}") for c in counts}
    grown = before.where(F.col("previous_batch_id").isNotNull()).withColumns(
        {"days": _days_between("previous_loaded_at", "loaded_at"), **gains}
    )
    return grown.select(
        "post_id",
        "batch_id",
        "previous_batch_id",
        "days",
        *gains,
        F.try_divide("reach_gain", "days").alias("reach_per_day"),
        F.coalesce(F.least(*gains) < 0, F.lit(False)).alias("shrunk"),
    )


def hashtag_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per month and hashtag: its posts, those of the month before, trending posts and mean lift over the segment.

    Each post counts in its latest version, once for a hashtag. Posts without a
    time or caption count in their segment's mean and threshold only.
    """
    columns = ["post_id", *SEGMENT, "post_content", "post_timestamp", "reach", "loaded_at", "batch_id"]
    posts = latest_versions(tables.raw_posts(spark, tables_dir).select(*columns)).select(
        *SEGMENT,
        fx.log_target("reach").alias("reach_log"),
        F.trunc("post_timestamp", "month").alias("month"),
        hashtags("post_content").alias("hashtags"),
    )
    used = with_lift(tables.saved(posts, "hashtag_posts")).where(F.col("month").isNotNull())
    monthly = used.select("month", "is_trending", "lift", F.explode("hashtags").alias("hashtag")).groupBy("month", "hashtag")
    counted = monthly.agg(
        F.count("*").alias("n_posts"),
        F.coalesce(F.sum(F.col("is_trending").cast("long")), F.lit(0)).alias("n_trending"),
        F.avg("lift").alias("mean_lift"),
    )
    earlier = Window.partitionBy("hashtag").orderBy("month")
    follows = F.add_months(F.lag("month").over(earlier), 1) == F.col("month")
    n_before = F.when(follows, F.lag("n_posts").over(earlier)).otherwise(0)
    return counted.select("month", "hashtag", "n_posts", n_before.alias("n_before"), "n_trending", "mean_lift")
