"""Scoring posts with saved weights or forests, and range checks against training data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators import runs
from reachlens.operators.lookup import bounded_lookup, one_row
from reachlens.schema import INTERACTIONS, LOG_LOG, SEGMENT


def with_log_features(posts: DataFrame) -> DataFrame:
    return posts.withColumns({n: fx.log_log(c) for c, n in zip(INTERACTIONS, LOG_LOG)})


def linear_score(alpha="alpha", beta="beta", gamma="gamma", intercept="intercept") -> Column:
    return (
        F.col(intercept)
        + F.col(alpha) * F.col(LOG_LOG[0])
        + F.col(beta) * F.col(LOG_LOG[1])
        + F.col(gamma) * F.col(LOG_LOG[2])
    )


def score_with_run(posts: DataFrame, run: DataFrame, out: str = "score") -> DataFrame:
    """Adds ``matched`` and ``out`` = intercept + a*L + b*C + g*S of the post's segment.

    A segment the run lacks, holds twice, or a null key is unmatched and
    scores 0.0; a matched post with a null or negative count scores null.
    The lookup has one row per segment and is broadcast after a size check.
    """
    lookup = bounded_lookup(runs.unique_segments(runs.scoring_lookup(run)).drop("model_type").withColumn("_hit", F.lit(True)))
    scored = with_log_features(posts).join(lookup, SEGMENT, "left")
    matched = F.col("_hit").isNotNull()
    return scored.withColumns(
        {"matched": matched, out: F.when(matched, linear_score()).otherwise(F.lit(0.0))}
    ).drop("_hit", "alpha", "beta", "gamma", "intercept")


def training_ranges(train_features: DataFrame | GroupedData, columns: list[str] = LOG_LOG) -> DataFrame:
    """Min and max of each feature over the training rows (nulls ignored): one row, or one per group."""
    aggs = []
    for c in columns:
        aggs += [F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max")]
    return train_features.agg(*aggs)


def clip_to_ranges(features: DataFrame, ranges: DataFrame, columns: list[str] = LOG_LOG, count: str = "n_clipped") -> DataFrame:
    """Clamp each feature into its training range and count the changed cells per row; nulls stay null.

    The ranges are a one-row aggregate; its values enter the projection as literals.
    """
    r = one_row(ranges)
    joined = features
    clamped, changed = {}, []
    for c in columns:
        lo, hi = F.lit(r[f"{c}__min"]).cast("double"), F.lit(r[f"{c}__max"]).cast("double")
        clamped[c] = F.when(F.col(c) < lo, lo).when(F.col(c) > hi, hi).otherwise(F.col(c))
        changed.append(F.when((F.col(c) < lo) | (F.col(c) > hi), 1).otherwise(0))
    total = changed[0]
    for x in changed[1:]:
        total = total + x
    return joined.withColumns({**clamped, count: total.cast("int")})


def drift_report(features: DataFrame, ranges: DataFrame, columns: list[str] = LOG_LOG) -> DataFrame:
    """Per feature: the training range and how many rows fall below, above, or are null."""
    r = one_row(ranges)
    aggs = []
    for c in columns:
        lo, hi = F.lit(r[f"{c}__min"]).cast("double"), F.lit(r[f"{c}__max"]).cast("double")
        aggs += [
            F.count_if(F.col(c) < lo).alias(f"{c}__below"),
            F.count_if(F.col(c) > hi).alias(f"{c}__above"),
            F.count_if(F.col(c).isNull()).alias(f"{c}__null"),
        ]
    bounds = [
        F.lit(r[f"{c}__{s}"]).cast("double").alias(f"{c}__{t}") for c in columns for s, t in (("min", "lo"), ("max", "hi"))
    ]
    wide = features.agg(*aggs).select("*", *bounds)
    parts = ", ".join(
        f"'{c}', `{c}__lo`, `{c}__hi`, `{c}__below`, `{c}__above`, `{c}__null`" for c in columns
    )
    long = wide.selectExpr(f"stack({len(columns)}, {parts}) AS (feature, train_min, train_max, n_below, n_above, n_null)")
    return long.select(
        "feature",
        "train_min",
        "train_max",
        "n_below",
        "n_above",
        (F.col("n_below") + F.col("n_above")).alias("n_outliers"),
        "n_null",
    )


def segment_drift(features: DataFrame, ranges: DataFrame, columns: list[str] = LOG_LOG) -> DataFrame:
    """Per segment and feature: the segment's training range and how many values lie below and above it.

    Without a training range these counts are null.
    """

    def report(c: str) -> Column:
        low, high = F.first(f"{c}__min"), F.first(f"{c}__max")
        below, above = (F.when(low.isNotNull(), F.count_if(outside)) for outside in (F.col(c) < F.col(f"{c}__min"), F.col(c) > F.col(f"{c}__max")))
        return F.struct(
            F.lit(c).alias("feature"),
            low.alias("train_min"),
            high.alias("train_max"),
            F.count(c).alias("n_values"),
            F.count_if(F.col(c).isNull()).alias("n_null"),
            below.alias("n_below"),
            above.alias("n_above"),
            F.try_divide(below + above, F.count(c)).alias("share_outside"),
        )

    reports = features.join(ranges, SEGMENT, "left").groupBy(*SEGMENT).agg(F.array(*[report(c) for c in columns]).alias("reports"))
    return reports.select(*SEGMENT, F.inline("reports"))
