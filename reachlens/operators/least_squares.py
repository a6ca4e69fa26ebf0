"""Per-group ordinary least squares from one aggregate pass.

Spark ML fits one model per call, and a segment can hold a third of all rows,
so the fit is expressed as an aggregate instead: per group the row count, the
feature and target means, the population covariance matrix of the features,
their covariances with the target and the target variance. ``covar_pop`` is
merged map-side with a numerically stable update, so a hot group is no harder
than a small one, and only one row per group leaves the aggregate.

The normal equations are then solved per group (one small row each, on the
driver) with the pseudo-inverse, which gives the minimum-norm coefficients
when the features are collinear.
"""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.operators.quantiles import small_lookup

# Singular values of the covariance matrix below this fraction of the largest count as zero.
PINV_RCOND = 1e-12


def group_moments(df: DataFrame, keys: list[str], features: list[str], target: str) -> DataFrame:
    """One row per group: n, means, feature covariances and feature-target covariances."""
    aggs = [F.count("*").alias("n")]
    aggs += [F.avg(f).alias(f"m_{i}") for i, f in enumerate(features)]
    aggs.append(F.avg(target).alias("m_y"))
    for i, j in itertools.combinations_with_replacement(range(len(features)), 2):
        aggs.append(F.covar_pop(features[i], features[j]).alias(f"s_{i}_{j}"))
    aggs += [F.covar_pop(f, target).alias(f"c_{i}") for i, f in enumerate(features)]
    aggs.append(F.var_pop(target).alias("v_y"))
    return df.groupBy(*keys).agg(*aggs)


def merge_moments(moments: DataFrame, keys: list[str], k: int) -> DataFrame:
    """One ``group_moments`` row per group of ``keys`` from rows that cover parts of it."""
    whole = Window.partitionBy(*keys)
    means = [*[f"m_{i}" for i in range(k)], "m_y"]
    share = F.col("n") / F.sum("n").over(whole)
    centred = moments.withColumns({"share": share, **{f"all_{m}": F.sum(share * F.col(m)).over(whole) for m in means}})

    def merged(own: str, a: str, b: str) -> Column:
        offset = (F.col(a) - F.col(f"all_{a}")) * (F.col(b) - F.col(f"all_{b}"))
        return F.sum(F.col("share") * (F.col(own) + offset)).alias(own)

    return centred.groupBy(*keys).agg(
        F.sum("n").alias("n"),
        *[F.first(f"all_{m}").alias(m) for m in means],
        *[merged(f"s_{i}_{j}", f"m_{i}", f"m_{j}") for i, j in itertools.combinations_with_replacement(range(k), 2)],
        *[merged(f"c_{i}", f"m_{i}", "m_y") for i in range(k)],
        merged("v_y", "m_y", "m_y"),
    )


def solve_normal_equations(d: dict, k: int) -> tuple[list[float], float, float]:
    """Minimum-norm coefficients, intercept and R² of one group from its moments."""
    sigma = np.empty((k, k))
    for i, j in itertools.combinations_with_replacement(range(k), 2):
        sigma[i, j] = sigma[j, i] = d[f"s_{i}_{j}"]
    c = np.array([d[f"c_{i}"] for i in range(k)])
    means = np.array([d[f"m_{i}"] for i in range(k)])
    b = np.linalg.pinv(sigma, rcond=PINV_RCOND, hermitian=True) @ c
    var_y = d["v_y"]
    if var_y <= 0:
        r2 = 1.0
    else:
        sse = max(var_y - 2.0 * float(b @ c) + float(b @ sigma @ b), 0.0)
        r2 = 1.0 - sse / var_y
    return [float(x) for x in b], float(d["m_y"] - float(b @ means)), float(r2)


def group_ols(
    df: DataFrame,
    keys: list[str],
    features: list[str],
    target: str,
    coef_names: list[str] | None = None,
    min_rows: int = 1,
) -> DataFrame:
    """Least squares of ``target`` on ``features`` with intercept, per group of ``keys``.

    Rows with a null feature or target are left out. Groups with fewer than
    ``min_rows`` rows produce no row. Output: the keys, ``n_samples``, one
    coefficient column per feature (``coef_names``), ``intercept`` and the
    in-sample ``r_squared`` = 1 - SSE / SST (1 when SST = 0).
    """
    coef_names = coef_names or [f"coef_{f}" for f in features]
    complete = df.where(F.col(target).isNotNull())
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    moments = group_moments(complete, keys, features, target).where(F.col("n") >= min_rows)
    return solve_moments(moments, keys, len(features), coef_names)


def solve_moments(moments: DataFrame, keys: list[str], k: int, coef_names: list[str]) -> DataFrame:
    """Coefficients, intercept, R² and n per group from a ``group_moments`` table.

    The moments table has one row per group; its rows are solved on the
    driver (a 3 x 3 pseudo-inverse each) and returned as a small DataFrame.
    """
    key_fields = [moments.schema[c] for c in keys]
    out = []
    for row in moments.collect():
        d = row.asDict()
        coefs, intercept, r2 = solve_normal_equations(d, k)
        out.append((*[d[c] for c in keys], *coefs, intercept, r2, d["n"]))
    schema = T.StructType(
        key_fields
        + [T.StructField(name, T.DoubleType()) for name in coef_names]
        + [
            T.StructField("intercept", T.DoubleType()),
            T.StructField("r_squared", T.DoubleType()),
            T.StructField("n_samples", T.LongType()),
        ]
    )
    return small_lookup(moments.sparkSession, out, schema)
