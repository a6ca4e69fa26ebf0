"""Reports over one run's weights table: statistics, leaders, dominance, pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.schema import SEGMENT, WEIGHT_COLUMNS

WEIGHT_LABELS = [
    # (weight column, label used in long-form chart data)
    ("alpha_likes", "Likes (α)"),
    ("beta_comments", "Comments (β)"),
    ("gamma_shares", "Shares (γ)"),
]
PIVOT_POST_TYPES = ["Image", "Video", "Link"]


def weights_table(run: DataFrame, places: int = 4) -> DataFrame:
    """Weights sorted by segment; normalized weights and R² rounded half to even."""
    rounded = {c: F.bround(c, places) for c in ("alpha_likes", "beta_comments", "gamma_shares", "r_squared")}
    return run.select(*WEIGHT_COLUMNS).withColumns(rounded).orderBy(*SEGMENT)


def top_segments(run: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` rows with the highest R², ties by platform, post type, then larger n_samples."""
    order = [F.col("r_squared").desc(), F.col("platform").asc(), F.col("post_type").asc(), F.col("n_samples").desc()]
    top = run.where(F.col("r_squared").isNotNull()).orderBy(*order).limit(n)
    w = Window.orderBy(*order)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), *SEGMENT, "r_squared", "n_samples")


def platform_statistics(run: DataFrame, places: int = 4) -> DataFrame:
    """Per platform: plain means of the normalized weights and of R², and the row count."""
    return run.groupBy("platform").agg(
        F.bround(F.avg("alpha_likes"), places).alias("avg_alpha_likes"),
        F.bround(F.avg("beta_comments"), places).alias("avg_beta_comments"),
        F.bround(F.avg("gamma_shares"), places).alias("avg_gamma_shares"),
        F.bround(F.avg("r_squared"), places).alias("avg_r_squared"),
        F.count("*").alias("total_segments"),
    )


def high_impact_interactions(run: DataFrame, places: int = 4) -> DataFrame:
    """Per platform, the post type with the largest comments weight and the one with the largest shares weight.

    Ties go to the alphabetically smallest post type; weights compare unrounded.
    """
    return run.groupBy("platform").agg(
        F.min_by("post_type", F.struct(-F.col("beta_comments"), F.col("post_type"))).alias("comments_post_type"),
        F.bround(F.max("beta_comments"), places).alias("comments_weight"),
        F.min_by("post_type", F.struct(-F.col("gamma_shares"), F.col("post_type"))).alias("shares_post_type"),
        F.bround(F.max("gamma_shares"), places).alias("shares_weight"),
    )


def dominance_patterns(run: DataFrame) -> DataFrame:
    """Per platform, how many rows each interaction leads (ties to likes, then comments)."""
    lead = fx.leading_weight("alpha_likes", "beta_comments", "gamma_shares")
    return run.withColumn("_lead", lead).groupBy("platform").agg(
        F.count_if(F.col("_lead") == "Likes").alias("likes_dominant"),
        F.count_if(F.col("_lead") == "Comments").alias("comments_dominant"),
        F.count_if(F.col("_lead") == "Shares").alias("shares_dominant"),
    )


def statistical_insights(run: DataFrame) -> DataFrame:
    """Leaders, means and dominance counts per platform in one row each."""
    return (
        high_impact_interactions(run)
        .join(platform_statistics(run), "platform")
        .join(dominance_patterns(run), "platform")
    )


def weight_pivot(run: DataFrame, value: str = "gamma_shares") -> DataFrame:
    """Platform by post type matrix of the mean shares weight; null where a cell has no row."""
    pivot = run.groupBy("platform").pivot("post_type", PIVOT_POST_TYPES).agg(F.avg(value))
    return pivot.select("platform", *[F.col(p).alias(p.lower()) for p in PIVOT_POST_TYPES])


def weights_long(run: DataFrame) -> DataFrame:
    """One row per run row and weight type, ordered by platform and post type."""
    stacked = ", ".join(f"'{label}', `{c}`" for c, label in WEIGHT_LABELS)
    return run.selectExpr(*SEGMENT, f"stack({len(WEIGHT_LABELS)}, {stacked}) AS (weight_type, weight_value)").orderBy(*SEGMENT)


def run_quality(weights: DataFrame) -> DataFrame:
    """Per saved run: row count and mean, minimum and maximum of the non-null R²."""
    return weights.groupBy("run_id").agg(
        F.max("trained_at").alias("trained_at"),
        F.max("model_type").alias("model_type"),
        F.count("*").alias("n_rows"),
        F.count("r_squared").alias("n_r2"),
        F.avg("r_squared").alias("r2_mean"),
        F.min("r_squared").alias("r2_min"),
        F.max("r_squared").alias("r2_max"),
    )
