"""What segment forests are fitted on, and the same features of posts that they predict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators import prepare, scoring
from reachlens.operators.segments import model_rows
from reachlens.sources import tables


def forest_rows(posts: DataFrame, age_mean: float | None = None, age_std: float | None = None) -> tuple[DataFrame, float | None, float]:
    """Complete model rows with engagement rate and density; age scaled by the rows' own fit unless given."""
    rows = model_rows(posts, keep=["post_id", "batch_id", "likes", "comments", "shares", "reach", "audience_age"])
    if age_mean is None:
        age_mean, age_std = prepare.age_scale(rows.where(F.col("audience_age").isNotNull()))
    z = prepare.scaled("audience_age", age_mean, age_std)
    out = rows.withColumns(
        {"engagement_rate": fx.engagement_rate(), "engagement_density": fx.engagement_density(z)}
    )
    return out, age_mean, age_std


def with_forest_features(spark: SparkSession, tables_dir: str, posts: DataFrame) -> DataFrame:
    """``posts`` with L, C, S and density; age is scaled as in the fit, and a null age is the training posts' median."""
    raw = tables.raw_posts(spark, tables_dir)
    _, mean, std = forest_rows(raw)
    median = prepare.column_medians(raw, ["audience_age"])["audience_age"]
    filled = posts.withColumn("audience_age", F.coalesce("audience_age", F.lit(median)))
    density = fx.engagement_density(prepare.scaled("audience_age", mean, std))
    return scoring.with_log_features(filled).withColumn("engagement_density", density)
