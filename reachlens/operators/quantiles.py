"""Exact and approximate per-group quantiles that scale with skewed groups.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group in
one task's memory, and a window over ``partitionBy(group)`` sorts a whole group
in one task. Neither survives a group holding a third of a 100 TB table.

``group_quantiles`` finds exact order statistics by narrowing a value bracket
per group with histogram passes. Each pass is a plain partial-aggregated
``groupBy(group, bucket).count()``; only the bracket bounds (one row per group
and target rank) travel to the driver. When a bracket holds at most
``finish_rows`` values, one final pass ranks just those values with a window,
so no task ever holds more than ``finish_rows`` values of a group. Percentiles
use linear interpolation between order statistics: position p * (n - 1)
counted from 0, as ``numpy.percentile`` and DuckDB's ``quantile_cont`` do.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest number of rows a driver-built lookup table may have and still be broadcast.
BROADCAST_MAX_ROWS = 200_000


def small_lookup(spark: SparkSession, rows: list, schema: T.StructType) -> DataFrame:
    """A DataFrame from driver-side rows, broadcast in joins when its size is bounded."""
    df = spark.createDataFrame(rows, schema)
    return F.broadcast(df) if len(rows) <= BROADCAST_MAX_ROWS else df


def _key_join(big: DataFrame, small: DataFrame, keys: list[str]) -> DataFrame:
    """Join on keys with null-safe equality; small carries the keys as ``_t_<key>``."""
    cond = [big[k].eqNullSafe(small[f"_t_{k}"]) for k in keys]
    return big.join(small, cond, "inner")


def _positions(n: int, p: float) -> tuple[int, int, float]:
    pos = p * (n - 1)
    lo = math.floor(pos)
    hi = math.ceil(pos)
    return lo, hi, pos - lo


WHOLE = "_whole"


def _clean_values(df: DataFrame, keys: list[str], value: str, cast_double: bool, weight: str | None = None) -> DataFrame:
    """Key columns, a non-null ``_v`` and its multiplicity ``_w``.

    Without keys, one constant key makes the whole table one group. ``weight``
    names a column of row multiplicities (for tables of value counts).
    """
    v = F.col(value).cast("double") if cast_double else F.col(value)
    key_cols = [F.col(k) for k in keys] if keys else [F.lit(0).alias(WHOLE)]
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    base = df.select(*key_cols, v.alias("_v"), w.alias("_w")).where(F.col("_v").isNotNull() & (F.col("_w") > 0))
    if isinstance(base.schema["_v"].dataType, (T.DoubleType, T.FloatType)):
        base = base.where(~F.isnan("_v"))
    return base


def group_stats(base: DataFrame, keys: list[str]) -> dict[tuple, tuple]:
    """(n, min, max) of ``_v`` per group with at least one value; one small row per group."""
    stats = base.groupBy(*keys).agg(F.sum("_w").alias("_n"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"))
    return {tuple(r[k] for k in keys): (r["_n"], r["_lo"], r["_hi"]) for r in stats.collect() if r["_n"]}


def order_statistics(
    base: DataFrame,
    keys: list[str],
    targets: dict[tuple, set[int]],
    stats: dict[tuple, tuple],
    *,
    finish_rows: int = 250_000,
    buckets: int = 2048,
) -> dict[tuple, object]:
    """Exact values at 0-based ranks of ``_v`` per group: {(group, rank): value}.

    ``base`` holds the key columns and a non-null ``_v`` (double or integral,
    kept in its own type so that large integers stay exact); ``stats`` is
    ``group_stats(base, keys)``.
    """
    spark = base.sparkSession
    value_type = base.schema["_v"].dataType
    key_fields = [base.schema[k] for k in keys]
    # state per (group, rank): [lo, hi, below, count, resolved value or None]
    state: dict[tuple, list] = {}
    for g, ranks in targets.items():
        n, lo, hi = stats[g]
        for r in ranks:
            state[(g, r)] = [lo, hi, 0, n, lo if lo == hi else None]

    bracket_schema = T.StructType(
        [T.StructField("_bid", T.IntegerType())]
        + [T.StructField(f"_t_{f.name}", f.dataType) for f in key_fields]
        + [
            T.StructField("_blo", value_type),
            T.StructField("_bhi", value_type),
            T.StructField("_ranks", T.ArrayType(T.LongType())),
        ]
    )

    def brackets(open_targets):
        """Group open targets that share a bracket, so each bracket is scanned once."""
        by_bracket = defaultdict(list)
        for g, r in open_targets:
            lo, hi, below, _, _ = state[(g, r)]
            by_bracket[(g, lo, hi, below)].append(r)
        rows, index = [], {}
        for bid, ((g, lo, hi, below), ranks) in enumerate(by_bracket.items()):
            rows.append((bid, *g, lo, hi, [r - below for r in ranks]))
            index[bid] = (g, below, ranks)
        return rows, index

    # A bracket that no longer narrows holds integers too close to be told apart as doubles, so only few values.
    narrowest: set[tuple] = set()
    while wide := [t for t, s in state.items() if s[4] is None and s[3] > finish_rows and t not in narrowest]:
        before = {t: state[t][:2] for t in wide}
        rows, index = brackets(wide)
        table = small_lookup(spark, rows, bracket_schema)
        v, lo, hi = (F.col(c).cast("double") for c in ("_v", "_blo", "_bhi"))
        hist = (
            _key_join(base, table, keys)
            .where(F.col("_v").between(F.col("_blo"), F.col("_bhi")))
            .withColumn(
                "_b",
                F.least(F.floor(F.coalesce(F.try_divide(v - lo, hi - lo), F.lit(0.0)) * buckets), F.lit(buckets - 1)).cast("int"),
            )
            .groupBy("_bid", "_ranks", "_b")
            .agg(F.sum("_w").alias("_c"), F.min("_v").alias("_mn"), F.max("_v").alias("_mx"))
        )
        w = Window.partitionBy("_bid").orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        hist = hist.withColumn("_cum", F.sum("_c").over(w)).withColumn("_prev", F.col("_cum") - F.col("_c"))
        hits = hist.where(F.exists("_ranks", lambda r: (r >= F.col("_prev")) & (r < F.col("_cum"))))
        for row in hits.select("_bid", "_c", "_mn", "_mx", "_prev", "_cum").collect():
            g, below, ranks = index[row["_bid"]]
            for r in ranks:
                if row["_prev"] <= r - below < row["_cum"]:
                    resolved = row["_mn"] if row["_mn"] == row["_mx"] else None
                    state[(g, r)] = [row["_mn"], row["_mx"], below + row["_prev"], row["_c"], resolved]
        narrowest |= {t for t in wide if state[t][:2] == before[t]}

    open_targets = [t for t, s in state.items() if s[4] is None]
    if open_targets:
        rows, index = brackets(open_targets)
        table = small_lookup(spark, rows, bracket_schema)
        w = Window.partitionBy("_bid").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        picked = (
            _key_join(base, table, keys)
            .where(F.col("_v").between(F.col("_blo"), F.col("_bhi")))
            .groupBy("_bid", "_ranks", "_v")
            .agg(F.sum("_w").alias("_w"))
            .withColumn("_cum", F.sum("_w").over(w))
            .withColumn("_prev", F.col("_cum") - F.col("_w"))
            .where(F.exists("_ranks", lambda r: (r >= F.col("_prev")) & (r < F.col("_cum"))))
            .select("_bid", "_prev", "_cum", "_v")
        )
        for row in picked.collect():
            g, below, ranks = index[row["_bid"]]
            for r in ranks:
                if row["_prev"] <= r - below < row["_cum"]:
                    state[(g, r)][4] = row["_v"]
    return {t: s[4] for t, s in state.items()}


def group_quantiles(
    df: DataFrame,
    keys: list[str],
    value: str,
    probs: dict[str, float],
    *,
    finish_rows: int = 250_000,
    buckets: int = 2048,
    weight: str | None = None,
) -> DataFrame:
    """Exact interpolated quantiles of ``value`` per group of ``keys``.

    Returns one row per group that has at least one non-null value: the keys,
    ``n_values`` and one double column per entry of ``probs`` (name ->
    probability in [0, 1]). Null and NaN values are ignored; null keys form
    their own group, so callers drop them first when they should not count.
    With ``weight``, each row stands for that many equal values, so a table
    of (value, count) pairs gives the quantiles of the rows it counts.
    """
    spark = df.sparkSession
    base = _clean_values(df, keys, value, cast_double=True, weight=weight)
    inner = keys or [WHOLE]
    key_fields = [base.schema[k] for k in keys]
    stats = group_stats(base, inner)
    targets = {g: {r for p in probs.values() for r in _positions(n, p)[:2]} for g, (n, _, _) in stats.items()}
    found = order_statistics(
        base, inner, targets, stats, finish_rows=finish_rows, buckets=buckets
    )
    out_rows = []
    for g, (n, _, _) in stats.items():
        values = []
        for p in probs.values():
            r0, r1, frac = _positions(n, p)
            v0, v1 = found[(g, r0)], found[(g, r1)]
            values.append(v0 if v0 == v1 else v0 + (v1 - v0) * frac)
        out_rows.append((*(g if keys else ()), n, *values))
    out_schema = T.StructType(
        key_fields
        + [T.StructField("n_values", T.LongType())]
        + [T.StructField(name, T.DoubleType()) for name in probs]
    )
    return small_lookup(spark, out_rows, out_schema)


def approx_group_quantiles(
    df: DataFrame, keys: list[str], value: str, probs: dict[str, float], *, relative_error: float = 1e-4
) -> DataFrame:
    """Approximate quantiles per group with a bounded rank error.

    Uses Spark's Greenwald-Khanna sketch (``percentile_approx``); each result
    is an observed value whose rank lies within ``relative_error * n`` of the
    requested rank. Sketches merge map-side, so a hot group costs no more
    memory than a small one.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    v = F.col(value).cast("double")
    base = df.select(*[F.col(k) for k in keys], v.alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    aggs = [F.count("*").alias("n_values")] + [
        F.percentile_approx("_v", F.lit(p), accuracy).alias(name) for name, p in probs.items()
    ]
    return base.groupBy(*keys).agg(*aggs)
