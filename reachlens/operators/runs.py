"""Selecting saved training runs and building scoring lookups from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.schema import SEGMENT, WEIGHT_COLUMNS


def newest_run_id(weights: DataFrame, model_type: str | None = None) -> DataFrame:
    """One row, column ``run_id``: the run with the greatest trained_at, ties to the greatest run_id."""
    w = weights if model_type is None else weights.where(F.col("model_type") == model_type)
    return w.agg(F.max_by("run_id", F.struct("trained_at", "run_id")).alias("run_id")).where(
        F.col("run_id").isNotNull()
    )


def latest_run(weights: DataFrame, model_type: str | None = None) -> DataFrame:
    """All rows of the newest run (optionally of one model type), repeated segments included.

    The newest run is a one-row aggregate, so the semi-join broadcasts a
    single row and the weights are never shuffled.
    """
    w = weights if model_type is None else weights.where(F.col("model_type") == model_type)
    newest = F.broadcast(newest_run_id(w, None))
    return w.join(newest, "run_id", "left_semi")


def run_weights(weights: DataFrame, model_type: str | None = None) -> DataFrame:
    """The newest run's 13-column weights table."""
    return latest_run(weights, model_type).select(*WEIGHT_COLUMNS)


def _raw_complete() -> Column:
    return (
        F.col("alpha_raw").isNotNull()
        & F.col("beta_raw").isNotNull()
        & F.col("gamma_raw").isNotNull()
        & F.col("intercept").isNotNull()
    )


def scoring_lookup(run: DataFrame, keys: list[str] = SEGMENT) -> DataFrame:
    """Segment, model type, the coefficients to apply and whether the segment repeats.

    With the run's id among ``keys``, it covers several runs at once.

    Raw coefficients and intercept are used when all four are present; older
    rows without them fall back to the normalized weights with intercept 0.
    """
    raw = _raw_complete()
    dup = F.count("*").over(Window.partitionBy(*keys)) > 1
    return run.select(
        *keys,
        "model_type",
        F.when(raw, F.col("alpha_raw")).otherwise(F.col("alpha_likes")).alias("alpha"),
        F.when(raw, F.col("beta_raw")).otherwise(F.col("beta_comments")).alias("beta"),
        F.when(raw, F.col("gamma_raw")).otherwise(F.col("gamma_shares")).alias("gamma"),
        F.when(raw, F.col("intercept")).otherwise(F.lit(0.0)).alias("intercept"),
        dup.alias("duplicate"),
    )


def unique_segments(lookup: DataFrame) -> DataFrame:
    """Lookup rows of segments held exactly once; a doubled segment matches nothing."""
    return lookup.where(~F.col("duplicate")).drop("duplicate")
