"""Seeded splits of exact size without a global sort.

Each row gets a seeded 64-bit hash of its content; a group's first ``q`` rows
in hash order are chosen. The q-th smallest hash is found with the exact
order-statistics operator (histogram passes, no shuffle of the rows), rows
below it are chosen by a comparison, and only the rows whose hash equals it
(copies of one row, or a hash collision) are ranked, in one tiny window.
"""

from __future__ import annotations

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.operators.quantiles import WHOLE, _clean_values, group_stats, order_statistics, small_lookup


def row_hash(seed: int, columns: list[str]) -> F.Column:
    """A seeded hash of the row content; identical rows share it, which is harmless as they are copies."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in columns])


def group_counts(df: DataFrame, keys: list[str]) -> dict[tuple, int]:
    return {tuple(r[k] for k in keys): r["n"] for r in df.groupBy(*keys).agg(F.count("*").alias("n")).collect()}


def exact_cut(
    df: DataFrame,
    key: str,
    quotas: dict[tuple, int] | Callable[[dict[tuple, int]], dict[tuple, int]],
    groups: list[str],
    flag: str = "chosen",
    order: list[str] | None = None,
) -> DataFrame:
    """Marks the first ``quotas[g]`` rows of each group in ``key`` order with ``flag`` = true.

    ``quotas`` is a dict, or a function from the groups' row counts to the
    dict (so the counts come from the same pass that finds the cut).
    ``order`` breaks ties among rows with equal keys. Groups missing from
    ``quotas`` choose nothing. Without groups, the one group's key is ().
    """
    if not groups:
        keyed = df.withColumn(WHOLE, F.lit(0))
        if callable(quotas):
            whole_quota = quotas

            def wrapped(counts):
                return {(0,): q for q in whole_quota({(): n for n in counts.values()}).values()}

        else:
            wrapped = {(0,): q for q in quotas.values()}
        return exact_cut(keyed, key, wrapped, [WHOLE], flag, order).drop(WHOLE)
    spark = df.sparkSession
    base = _clean_values(df, groups, key, cast_double=False)
    stats = group_stats(base, groups)
    if callable(quotas):
        quotas = quotas({g: n for g, (n, _, _) in stats.items()})
    targets = {g: {q - 1} for g, q in quotas.items() if q > 0 and g in stats}
    found = order_statistics(base, groups, targets, stats) if targets else {}
    cut_rows = [(*g, found[(g, q - 1)], q) for g, q in quotas.items() if q > 0 and g in stats]
    key_type = df.schema[key].dataType
    schema = T.StructType(
        [T.StructField(f"_g_{g}", df.schema[g].dataType) for g in groups]
        + [T.StructField("_kcut", key_type), T.StructField("_quota", T.LongType())]
    )
    cuts = small_lookup(spark, cut_rows, schema)
    joined = df.join(cuts, [df[g].eqNullSafe(cuts[f"_g_{g}"]) for g in groups], "left")
    below = joined.where(F.col("_kcut").isNotNull() & (F.col(key) < F.col("_kcut")))
    counts_below = below.groupBy(*[f"_g_{g}" for g in groups]).agg(F.count("*").alias("_below"))
    take = {tuple(r[f"_g_{g}"] for g in groups): r["_below"] for r in counts_below.collect()}
    tie_rows = [(*g, q - take.get(g, 0)) for g, q in quotas.items() if q > 0 and g in stats]
    tie_schema = T.StructType(
        [T.StructField(f"_h_{g}", df.schema[g].dataType) for g in groups] + [T.StructField("_take", T.LongType())]
    )
    ties_take = small_lookup(spark, tie_rows, tie_schema)

    rest = joined.where(F.col("_kcut").isNull() | (F.col(key) != F.col("_kcut"))).withColumn(
        flag, F.coalesce(F.col(key) < F.col("_kcut"), F.lit(False))
    )
    ties = joined.where(F.col(key) == F.col("_kcut"))
    ties = ties.join(ties_take, [ties[f"_g_{g}"].eqNullSafe(ties_take[f"_h_{g}"]) for g in groups], "left")
    w = Window.partitionBy(*[f"_g_{g}" for g in groups]).orderBy(*[F.col(c) for c in (order or [key])])
    ties = ties.withColumn(flag, F.row_number().over(w) <= F.col("_take")).drop("_take", *[f"_h_{g}" for g in groups])
    cols = df.columns + [flag]
    return rest.select(*cols).unionByName(ties.select(*cols))


def train_count(n: int, pct: float) -> int:
    """floor(n * pct / 100) computed exactly."""
    return int(Fraction(str(pct)) * n // 100)


def holdout_quotas(class_counts: dict[tuple, int], test_size: float) -> dict[tuple, int]:
    """ceil(test_size * n) test rows shared among classes by largest remainder."""
    n = sum(class_counts.values())
    if n == 0:
        return {}
    frac = Fraction(str(test_size))
    t = -((-frac * n) // 1)
    quotas = {c: int(t * k // n) for c, k in class_counts.items()}
    left = int(t) - sum(quotas.values())
    by_remainder = sorted(class_counts, key=lambda c: (-(t * class_counts[c] - quotas[c] * n), c))
    for c in by_remainder[:left]:
        quotas[c] += 1
    return quotas
