"""Segment model inputs and per-segment linear weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators.least_squares import group_ols
from reachlens.schema import INTERACTIONS, LOG_LOG, SEGMENT, WEIGHT_COLUMNS

MIN_SAMPLES = 10


def model_rows(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Posts usable for a segment fit, with their features.

    Keeps rows whose segment keys, counts and reach are present and whose
    counts are non-negative, and adds L, C, S (log-log likes, comments,
    shares) and ``reach_log``.
    """
    cond = F.lit(True)
    for c in SEGMENT + INTERACTIONS + ["reach"]:
        cond = cond & F.col(c).isNotNull()
    for c in INTERACTIONS:
        cond = cond & (F.col(c) >= 0)
    return posts.where(cond).select(
        *[F.col(c) for c in (keep or [])],
        *SEGMENT,
        *[fx.log_log(c).alias(n) for c, n in zip(INTERACTIONS, LOG_LOG)],
        fx.log_target("reach").alias("reach_log"),
    )


def segment_sizes(rows: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Segments with at least ``min_samples`` rows and their row counts."""
    return rows.groupBy(*SEGMENT).agg(F.count("*").alias("n_samples")).where(F.col("n_samples") >= min_samples)


def with_normalized(df: DataFrame) -> DataFrame:
    """Adds alpha_likes, beta_comments, gamma_shares = |raw| / sum |raw| (all 0 when the sum is 0)."""
    a, b, c = fx.normalized_weights("alpha_raw", "beta_raw", "gamma_raw")
    return df.withColumns({"alpha_likes": a, "beta_comments": b, "gamma_shares": c})


def linear_weights(
    rows: DataFrame,
    target: str = "reach_log",
    min_samples: int = MIN_SAMPLES,
) -> DataFrame:
    """The 13-column weights table of per-segment least squares of ``target`` on L, C, S."""
    fit = group_ols(rows, SEGMENT, LOG_LOG, target, ["alpha_raw", "beta_raw", "gamma_raw"], min_rows=min_samples)
    return with_normalized(fit).select(
        *[F.col(c) for c in WEIGHT_COLUMNS if c not in ("model_type", "target_col")],
        F.lit("linear").alias("model_type"),
        F.lit(target).alias("target_col"),
    ).select(*WEIGHT_COLUMNS)
