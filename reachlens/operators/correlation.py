"""Pearson correlations and column summaries."""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.operators.lookup import one_row

STRENGTH_STEPS = [
    # (upper bound of |r|, label)
    (0.1, "negligible"),
    (0.3, "weak"),
    (0.5, "moderate"),
    (0.7, "strong"),
]


def strength(r: Column) -> Column:
    """Label of |r|; null when r is null."""
    out = None
    for bound, label in STRENGTH_STEPS:
        cond = F.abs(r) < bound
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.when(r.isNotNull(), out.otherwise(F.lit("very strong")))


def direction(r: Column) -> Column:
    """'positive' for r > 0, else 'negative' (r = 0 included); null when r is null."""
    return F.when(r > 0, F.lit("positive")).when(r.isNotNull(), F.lit("negative"))


def _pair_aggs(a: str, b: str, tag: str) -> list[Column]:
    """Count and Pearson's r of the complete pairs; r is null where a column doesn't vary."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x, y = F.when(both, F.col(a)), F.when(both, F.col(b))
    # Rounding can leave a constant column a tiny deviation, so its extremes decide.
    varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    r = F.when(varies, F.try_divide(F.covar_pop(a, b), F.stddev_pop(x) * F.stddev_pop(y)))
    return [F.count_if(both).alias(f"{tag}__n"), r.alias(f"{tag}__r")]


def _guarded_r(tag: str) -> Column:
    r = F.col(f"{tag}__r")
    # greatest() passes over nulls, so they are told apart first.
    return F.when((F.col(f"{tag}__n") >= 2) & r.isNotNull() & ~F.isnan(r), F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)))


def _varying_pairs(df: DataFrame, pairs: list[tuple[str, str]], place: dict[str, int]) -> list[tuple[int, bool]]:
    """For each pair, how many rows have both values, and whether both of them vary there.

    Counts and extremes are taken once for each combination of missing columns,
    not for each pair.
    """
    has = {c: f"has{i}" for c, i in place.items()}
    extremes = [f(F.col(c)).alias(f"{f.__name__}{i}") for c, i in place.items() for f in (F.min, F.max)]
    gaps = df.groupBy(*[F.col(c).isNotNull().alias(has[c]) for c in place]).agg(F.count("*").alias("n"), *extremes)
    checks = []
    for k, pair in enumerate(pairs):
        both = F.col(has[pair[0]]) & F.col(has[pair[1]])
        low, high = ([F.when(both, F.col(f"{end}{place[c]}")) for c in pair] for end in ("min", "max"))
        varies = (F.min(low[0]) < F.max(high[0])) & (F.min(low[1]) < F.max(high[1]))
        checks += [F.coalesce(F.sum(F.when(both, F.col("n"))), F.lit(0)).alias(f"n{k}"), F.coalesce(varies, F.lit(False)).alias(f"varies{k}")]
    row = one_row(gaps.agg(*checks))
    return [(row[f"n{k}"], row[f"varies{k}"]) for k in range(len(pairs))]


def pair_correlations(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """One row per pair: col_a, col_b, n_pairs, r (null below 2 pairs or with zero variance), labels."""
    place = {c: i for i, c in enumerate(dict.fromkeys(c for pair in pairs for c in pair))}
    cast = df.select(*[F.col(c).cast("double").alias(c) for c in place])
    found = _varying_pairs(cast, pairs, place)
    varying = [k for k, (_, varies) in enumerate(found) if varies]
    r = one_row(cast.agg(*[F.corr(*pairs[k]).alias(str(k)) for k in varying])) if varying else {}
    limited = [None if r.get(str(k)) is None or math.isnan(r[str(k)]) else max(-1.0, min(1.0, r[str(k)])) for k in range(len(pairs))]
    rows = [(*pair, n, value) for pair, (n, _), value in zip(pairs, found, limited)]
    long = df.sparkSession.createDataFrame(rows, "col_a string, col_b string, n_pairs long, r double").coalesce(1)
    return long.select("*", strength(F.col("r")).alias("strength"), direction(F.col("r")).alias("direction"))


def pair_with_summaries(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row for two double columns: n_pairs, r, its labels, and each column's mean, std, min and max."""
    summaries = []
    for c in (a, b):
        deviation = F.when(F.count(c) >= 2, F.stddev_samp(c))
        summaries += [F.avg(c).alias(f"{c}_mean"), deviation.alias(f"{c}_std"), F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
    row = df.agg(*_pair_aggs(a, b, "p"), *summaries).withColumn("r", _guarded_r("p"))
    labels = [strength(F.col("r")).alias("strength"), direction(F.col("r")).alias("direction")]
    return row.select(F.col("p__n").alias("n_pairs"), "r", *labels, *[f"{c}_{s}" for c in (a, b) for s in ("mean", "std", "min", "max")])


def all_pairs(columns: list[str]) -> list[tuple[str, str]]:
    return list(itertools.combinations(columns, 2))


def column_summaries(df: DataFrame, columns: list[str]) -> DataFrame:
    """One row per column over its non-null values: n_values, mean, sample std, min, max (as double)."""
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"c{i}__n"),
            F.avg(x).alias(f"c{i}__mean"),
            F.stddev_samp(x).alias(f"c{i}__std"),
            F.min(x).alias(f"c{i}__min"),
            F.max(x).alias(f"c{i}__max"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', `c{i}__n`, `c{i}__mean`, `c{i}__std`, `c{i}__min`, `c{i}__max`" for i, c in enumerate(columns)
    )
    long = wide.selectExpr(f"stack({len(columns)}, {parts}) AS (column, n_values, mean, std, min, max)")
    return long.withColumn("std", F.when((F.col("n_values") >= 2) & ~F.isnan("std"), F.col("std")))
