"""Trending flags, segment z-scores, weighted trend scores and top posts.

Thresholds and segment statistics are aggregated per segment (one small row
each) and broadcast back; the posts are never repartitioned by segment, so a
segment holding a third of all posts costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators.lookup import bounded_lookup
from reachlens.operators.quantiles import approx_group_quantiles, group_quantiles
from reachlens.schema import SEGMENT

TREND_PERCENTILE = 90.0
DEFAULT_WEIGHTS = (0.33, 0.33, 0.34)


def _keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def segment_thresholds(
    df: DataFrame,
    value: str,
    percentile: float = TREND_PERCENTILE,
    keys: list[str] = SEGMENT,
    approximate: bool = False,
    relative_error: float = 1e-4,
) -> DataFrame:
    """Per segment with a non-null key: ``n_values`` and ``threshold`` = the percentile of ``value``."""
    rows = df.where(_keys_present(keys)).select(*keys, value)
    probs = {"threshold": percentile / 100.0}
    if approximate:
        return bounded_lookup(approx_group_quantiles(rows, keys, value, probs, relative_error=relative_error))
    return group_quantiles(rows, keys, value, probs)


def flag_trending(
    df: DataFrame,
    value: str,
    thresholds: DataFrame,
    keys: list[str] = SEGMENT,
    flag: str = "is_trending",
) -> DataFrame:
    """Adds ``threshold`` and ``flag`` = 1 when value >= its segment's threshold, else 0.

    Rows with a null key or a null value get flag 0.
    """
    t = thresholds.select(*keys, "threshold")
    out = df.join(t, keys, "left")
    return out.withColumn(flag, F.when(F.col(value) >= F.col("threshold"), 1).otherwise(0).cast("int"))


def trending(
    df: DataFrame, value: str, percentile: float = TREND_PERCENTILE, keys: list[str] = SEGMENT, flag: str = "is_trending"
) -> DataFrame:
    return flag_trending(df, value, segment_thresholds(df, value, percentile, keys), keys, flag)


def segment_zscores(df: DataFrame, columns: list[str], keys: list[str] = SEGMENT, suffix: str = "_zscore") -> DataFrame:
    """(x - segment mean) / segment sample deviation, per column.

    0.0 when the segment has fewer than two values or zero deviation, for a
    null value and for a null key; null values are left out of the statistics.
    """
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"_n{i}"), F.avg(c).alias(f"_m{i}"), F.stddev_samp(c).alias(f"_s{i}")]
    stats = bounded_lookup(df.where(_keys_present(keys)).groupBy(*keys).agg(*aggs))
    out = df.join(stats, keys, "left")
    zs = {}
    for i, c in enumerate(columns):
        ok = (F.col(f"_n{i}") >= 2) & (F.col(f"_s{i}") > 0) & F.col(c).isNotNull()
        zs[f"{c.replace('_log_log', '')}{suffix}"] = F.when(ok, (F.col(c) - F.col(f"_m{i}")) / F.col(f"_s{i}")).otherwise(0.0)
    return out.withColumns(zs).drop(*[f"_{p}{i}" for i in range(len(columns)) for p in "nms"])


def segment_weights_or_default(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Normalized weights of each post's segment, or 0.33, 0.33, 0.34 when absent or held twice."""
    w = lookup.groupBy(*SEGMENT).agg(
        F.count("*").alias("_rows"),
        F.first("alpha_likes").alias("_a"),
        F.first("beta_comments").alias("_b"),
        F.first("gamma_shares").alias("_g"),
    )
    w = bounded_lookup(w.where(F.col("_rows") == 1).drop("_rows"))
    out = df.join(w, SEGMENT, "left")
    a, b, g = DEFAULT_WEIGHTS
    return out.withColumns(
        {
            "alpha": F.coalesce(F.col("_a"), F.lit(a)),
            "beta": F.coalesce(F.col("_b"), F.lit(b)),
            "gamma": F.coalesce(F.col("_g"), F.lit(g)),
        }
    ).drop("_a", "_b", "_g")


def weighted_score(df: DataFrame) -> DataFrame:
    """Adds weighted_score = a*zL + b*zC + g*zS and primary_driver (largest weight; ties to likes, then comments)."""
    score = (
        F.col("alpha") * F.col("likes_zscore")
        + F.col("beta") * F.col("comments_zscore")
        + F.col("gamma") * F.col("shares_zscore")
    )
    return df.withColumns(
        {"weighted_score": score, "primary_driver": fx.leading_weight("alpha", "beta", "gamma")}
    )


def top_per_group(
    df: DataFrame, group: str, order: list[Column], n: int = 5, rank: str = "rank"
) -> DataFrame:
    """The first ``n`` rows of each group under ``order``.

    A ``row_number`` filter lets Spark insert a per-partition group limit
    before the shuffle, so only ``n`` rows per group and partition move.
    """
    w = Window.partitionBy(group).orderBy(*order)
    return df.where(F.col(group).isNotNull()).withColumn(rank, F.row_number().over(w)).where(F.col(rank) <= n)


def approx_segment_thresholds(df: DataFrame, value: str, percentile: float = TREND_PERCENTILE, relative_error: float = 1e-4) -> DataFrame:
    return segment_thresholds(df, value, percentile, approximate=True, relative_error=relative_error)
