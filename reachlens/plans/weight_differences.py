"""Whether interactions count differently for the post types of a platform."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators.least_squares import group_moments
from reachlens.operators.merge import latest_versions
from reachlens.operators.segments import model_rows
from reachlens.plans.current_posts import clean_posts
from reachlens.plans.tables import delivered_posts
from reachlens.schema import INTERACTIONS, LOG_LOG, SEGMENT
from reachlens.sources import tables

MIN_POSTS = 10
#: Standard errors beyond which chance explains a difference in fewer than one of twenty cases.
CRITICAL = 1.96
#: Correlation matrices with a smaller ratio of least to greatest eigenvalue count as collinear.
COLLINEAR = 1e-10


def coefficient_errors(row: dict) -> tuple[np.ndarray, np.ndarray] | None:
    """Least-squares coefficients and their standard errors from one ``group_moments`` row; None if collinear."""
    k = len(LOG_LOG)
    covariance = np.array([[row[f"s_{min(i, j)}_{max(i, j)}"] for j in range(k)] for i in range(k)])
    scale = np.sqrt(np.diag(covariance))
    if not (scale > 1e-9).all():
        return None
    correlation = covariance / np.outer(scale, scale)
    eigenvalues = np.linalg.eigvalsh(correlation)
    if eigenvalues[0] < COLLINEAR * eigenvalues[-1]:
        return None
    inverse = np.linalg.inv(correlation) / np.outer(scale, scale)
    with_target = np.array([row[f"c_{i}"] for i in range(k)])
    weights = inverse @ with_target
    residual = max(row["v_y"] - weights @ with_target, 0.0) / (row["n"] - k - 1)
    return weights, np.sqrt(residual * np.diag(inverse))


def _fitted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for row in batch.to_dict("records"):
            weights, errors = coefficient_errors(row) or ([None] * len(LOG_LOG), [None] * len(LOG_LOG))
            rows += [(*[row[c] for c in SEGMENT], *x) for x in zip(INTERACTIONS, weights, errors)]
        yield pd.DataFrame(rows, columns=[*SEGMENT, "interaction", "weight", "error"]).astype({"weight": float, "error": float})


def post_type_weight_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per platform, pair of post types and interaction: both weights, their difference and whether it exceeds chance.

    Posts are cleaned and taken in their latest version. They are aggregated to
    one row of moments per segment; only those rows are fitted and paired.
    """
    posts = clean_posts(latest_versions(delivered_posts(spark, tables_dir))).where("problem IS NULL")
    moments = group_moments(model_rows(posts).dropna(), SEGMENT, LOG_LOG, "reach_log").where(F.col("n") >= MIN_POSTS)
    schema = "platform string, post_type string, interaction string, weight double, error double"
    fits = tables.saved(moments.mapInPandas(_fitted, schema), "segment_fits")
    # An undefined fit comes back as NaN from pandas.
    fits = fits.withColumns({c: F.nullif(c, F.lit(float("nan"))) for c in ("weight", "error")})
    side = lambda s: fits.withColumnsRenamed({c: f"{c}_{s}" for c in ("post_type", "weight", "error")})
    pairs = side("a").join(side("b"), ["platform", "interaction"]).where("post_type_a < post_type_b")
    both = pairs.withColumn("difference", F.col("weight_a") - F.col("weight_b"))
    known = F.col("difference").isNotNull()
    error = F.sqrt(F.col("error_a") ** 2 + F.col("error_b") ** 2)
    return both.select(
        "platform",
        "post_type_a",
        "post_type_b",
        "interaction",
        *[F.when(known, F.col(c)).alias(c) for c in ("weight_a", "weight_b")],
        "difference",
        error.alias("std_error"),
        (F.abs("difference") > CRITICAL * error).alias("differs"),
    ).withColumns({c: F.when(known, F.col(c)) for c in ("std_error", "differs")})
