"""How well segment weights predict posts that they were not fitted on."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators.least_squares import group_moments, group_ols, solve_moments
from reachlens.operators.lookup import bounded_lookup
from reachlens.operators.scoring import linear_score
from reachlens.operators.segments import MIN_SAMPLES, model_rows
from reachlens.schema import INTERACTIONS, LOG_LOG, SEGMENT
from reachlens.sources import tables

COEFFICIENTS = ["alpha", "beta", "gamma"]


def usable_rows(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Posts with segment keys, counts and reach, none of them negative, and their features."""
    return model_rows(posts, keep).where(F.col("reach_log").isNotNull())


def out_of_sample_r2(predicted: Column, actual: str) -> Column:
    """1 - SSE / SST over the rows with a prediction, as an aggregate; null with fewer than two distinct values."""
    measured = F.when(predicted.isNotNull(), F.col(actual))
    error = F.sum((predicted - F.col(actual)) ** 2)
    return F.when(F.min(measured) < F.max(measured), 1 - error / (F.var_pop(measured) * F.count(measured)))


def earlier_moments(moments: DataFrame, keys: list[str], order: str, k: int) -> DataFrame:
    """Per row of a ``group_moments`` table, the moments of all rows of its ``keys`` that come before by ``order``.

    Sums are taken around the means of the first row, which keeps them exact
    enough for nearly constant features and independent of later rows.
    """
    group = Window.partitionBy(*keys).orderBy(order)
    before = group.rowsBetween(Window.unboundedPreceding, -1)
    means = [f"m_{i}" for i in range(k)] + ["m_y"]
    centred = moments.withColumns({f"d{m}": F.col(m) - F.first(m).over(group) for m in means})
    centred = centred.withColumns({f"first_{m}": F.first(m).over(group) for m in means})
    n = F.sum("n").over(before)
    offset = {m: F.sum(F.col("n") * F.col(f"d{m}")).over(before) / n for m in means}

    def merged(own: str, a: str, b: str) -> Column:
        total = F.sum(F.col("n") * (F.col(own) + F.col(f"d{a}") * F.col(f"d{b}"))).over(before)
        return (total / n - offset[a] * offset[b]).alias(own)

    pairs = itertools.combinations_with_replacement(range(k), 2)
    return centred.select(
        *keys,
        order,
        n.alias("n"),
        *[(F.col(f"first_{m}") + offset[m]).alias(m) for m in means],
        *[merged(f"s_{i}_{j}", f"m_{i}", f"m_{j}") for i, j in pairs],
        *[merged(f"c_{i}", f"m_{i}", "m_y") for i in range(k)],
        merged("v_y", "m_y", "m_y"),
    )


def monthly_backtest(spark: SparkSession, tables_dir: str, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """For each month, the error of segment weights fitted on all earlier posts.

    The posts are aggregated once per month and segment; the moments of earlier
    months add up to every month's fit, so no post is read again for each month.
    Posts of segments with fewer than ``min_samples`` earlier ones aren't scored.
    """
    posts = tables.raw_posts(spark, tables_dir).where(F.col("post_timestamp").isNotNull())
    rows = usable_rows(posts, ["post_timestamp"]).withColumn("month", F.trunc("post_timestamp", "month"))
    moments = tables.saved(group_moments(rows, [*SEGMENT, "month"], LOG_LOG, "reach_log"), "monthly_moments")
    earlier = earlier_moments(moments, SEGMENT, "month", len(LOG_LOG)).where(F.col("n") >= min_samples)
    fits = bounded_lookup(solve_moments(earlier, [*SEGMENT, "month"], len(LOG_LOG), COEFFICIENTS))
    predicted = linear_score()
    measured = (
        rows.join(fits, [*SEGMENT, "month"], "left")
        .groupBy("month")
        .agg(
            F.count("*").alias("n_test"),
            F.count(predicted).alias("n_scored"),
            out_of_sample_r2(predicted, "reach_log").alias("r2"),
            F.avg(F.abs(predicted - F.col("reach_log"))).alias("mae"),
        )
    )
    # One row per calendar month is left, so a window without partitions is small.
    before = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    n_train = F.coalesce(F.sum("n_test").over(before), F.lit(0)).alias("n_train")
    return measured.select("month", n_train, "n_test", "n_scored", "r2", "mae")


def fixed_weight_benchmark(spark: SparkSession, tables_dir: str, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """Per segment, whether weights learned for each interaction beat counting all interactions alike.

    Both models are fitted on the training posts and measured on the new posts.
    """
    total = fx.log_log(fx.total_interactions()).alias("total_log_log")
    columns = [*SEGMENT, *LOG_LOG, "reach_log"]
    train = usable_rows(tables.raw_posts(spark, tables_dir), INTERACTIONS).select(*columns, total)
    test = usable_rows(tables.new_posts(spark, tables_dir), INTERACTIONS).select(*columns, total)
    learned = group_ols(train, SEGMENT, LOG_LOG, "reach_log", COEFFICIENTS, min_samples)
    fixed = group_ols(train, SEGMENT, ["total_log_log"], "reach_log", ["slope"], min_samples)
    fits = learned.select(*SEGMENT, "n_samples", *COEFFICIENTS, "intercept").join(
        fixed.select(*SEGMENT, "slope", F.col("intercept").alias("base")), SEGMENT
    )
    fits = bounded_lookup(fits)
    measured = (
        test.join(fits, SEGMENT)
        .groupBy(*SEGMENT)
        .agg(
            F.count("*").alias("n_test"),
            out_of_sample_r2(linear_score(), "reach_log").alias("learned_r2"),
            out_of_sample_r2(F.col("base") + F.col("slope") * F.col("total_log_log"), "reach_log").alias("fixed_r2"),
        )
    )
    better = F.when(F.col("learned_r2") > F.col("fixed_r2"), "learned").when(F.col("fixed_r2").isNotNull(), "fixed")
    return fits.join(measured, SEGMENT, "left").select(
        *SEGMENT,
        F.col("n_samples").alias("n_train"),
        F.coalesce("n_test", F.lit(0)).alias("n_test"),
        "learned_r2",
        "fixed_r2",
        better.alias("better"),
    )
