"""Correlations of the raw post columns and their summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators import correlation
from reachlens.operators.lookup import one_row
from reachlens.schema import INTERACTIONS, NUMERIC_COLUMNS
from reachlens.sources import tables


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson r of every pair of numeric raw post columns, labelled by strength and direction."""
    posts = tables.raw_posts(spark, tables_dir)
    return correlation.pair_correlations(posts, correlation.all_pairs(NUMERIC_COLUMNS))


def column_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum of each numeric raw post column."""
    return correlation.column_summaries(tables.raw_posts(spark, tables_dir), NUMERIC_COLUMNS)


def correlation_report(spark: SparkSession, tables_dir: str, target: str = "reach") -> DataFrame:
    """Likes, comments and shares against reach: r, labels and both columns' summaries."""
    posts = tables.raw_posts(spark, tables_dir)
    pairs = correlation.pair_correlations(posts, [(c, target) for c in INTERACTIONS])
    summary = correlation.column_summaries(posts, INTERACTIONS + [target])
    x = summary.select(
        F.col("column"), *[F.col(s).alias(f"x_{s}") for s in ("mean", "std", "min", "max")]
    )
    y = one_row(summary.where(F.col("column") == target).select(*[F.col(s).alias(f"y_{s}") for s in ("mean", "std", "min", "max")]))
    out = pairs.withColumnRenamed("col_a", "column").drop("col_b").join(x, "column").withColumns(
        {name: F.lit(value).cast("double") for name, value in y.items()}
    )
    return out.select(
        "column", "n_pairs", "r", "strength", "direction",
        "x_mean", "x_std", "x_min", "x_max", "y_mean", "y_std", "y_min", "y_max",
    )


def correlate_columns(
    spark: SparkSession, tables_dir: str, col1: str = "likes", col2: str = "reach", data_source: str | None = None
) -> DataFrame:
    """Pearson r of any two numeric post columns and their summaries, one row per data source.

    ``data_source`` is "train" (raw posts), "test" (new posts) or None for both.
    """
    wrong = [c for c in (col1, col2) if c not in NUMERIC_COLUMNS]
    if wrong:
        raise ValueError(f"not a numeric post column: {', '.join(wrong)}")
    sources = {"train": tables.raw_posts, "test": tables.new_posts}
    chosen = list(sources) if data_source is None else [data_source]
    values = {"x": F.col(col1).cast("double"), "y": F.col(col2).cast("double")}
    rows = None
    for name in chosen:
        posts = sources[name](spark, tables_dir).select(*[v.alias(k) for k, v in values.items()])
        row = correlation.pair_with_summaries(posts, "x", "y").select(
            F.lit(name).alias("data_source"), F.lit(col1).alias("col1"), F.lit(col2).alias("col2"), "*"
        )
        rows = row if rows is None else rows.unionByName(row)
    return rows.withColumnsRenamed({f"{a}_{s}": f"{b}_{s}" for a, b in (("x", "col1"), ("y", "col2")) for s in ("mean", "std", "min", "max")})
