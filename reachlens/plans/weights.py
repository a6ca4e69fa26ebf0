"""Per-segment engagement weights of likes, comments and shares on reach."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators import prepare
from reachlens.operators.segments import MIN_SAMPLES, linear_weights, model_rows, segment_sizes
from reachlens.schema import INTERACTIONS, LOG_LOG, SEGMENT, WEIGHTS
from reachlens.sources import tables


def prepared_model_rows(posts: DataFrame) -> DataFrame:
    """Posts with medians filled into counts and reach, 'None' into segment keys, and L, C, S, y.

    Only the four columns the fit uses are imputed, so the scan reads six
    columns. Rows whose filled count is negative (an undefined log) are left out.
    """
    medians = prepare.column_medians(posts, INTERACTIONS + ["reach"])
    filled = posts.select(
        *[e.alias(c) for c, e in prepare.fill_text(SEGMENT).items()],
        *[e.alias(c) for c, e in prepare.fill_numeric(medians).items()],
    )
    return filled.select(
        *SEGMENT,
        *[fx.log_log(c).alias(n) for c, n in zip(INTERACTIONS, LOG_LOG)],
        fx.log_target("reach").alias("reach_log"),
    ).where(F.col(LOG_LOG[0]).isNotNull() & F.col(LOG_LOG[1]).isNotNull() & F.col(LOG_LOG[2]).isNotNull())


def engagement_weights_of(posts: DataFrame, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """The 13-column linear weights table of prepared posts; always all 13 columns."""
    return linear_weights(prepared_model_rows(posts), "reach_log", min_samples)


def engagement_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which interaction drives reach in each segment: linear weights on log reach.

    Reads ``raw_posts``; nulls are imputed (medians, 'None') before fitting, so
    posts with a missing key form a 'None' segment.
    """
    df = engagement_weights_of(tables.raw_posts(spark, tables_dir))
    return df.select(*[F.col(f.name).cast(f.dataType) for f in WEIGHTS.fields])


def segment_ols_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-segment least squares of log reach on L, C, S over complete posts only."""
    rows = model_rows(tables.raw_posts(spark, tables_dir))
    return linear_weights(rows).select(
        *SEGMENT, "alpha_raw", "beta_raw", "gamma_raw", "intercept", "r_squared", "n_samples"
    )


def eligible_segments(spark: SparkSession, tables_dir: str, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Segments with at least ``min_samples`` complete posts; smaller ones are left out silently."""
    return segment_sizes(model_rows(tables.raw_posts(spark, tables_dir)), min_samples)
