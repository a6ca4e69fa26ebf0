"""Held-out validation: target range, intercept calibration, scale alignment and metrics.

Every metric is one aggregate over the scored rows; shifts are one-row
aggregates cross-joined (broadcast) back, so the scored posts never shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import types as T

from reachlens.functions.stats import pearson_p_value
from reachlens.operators.lookup import one_row
from reachlens.operators.quantiles import group_quantiles

GRADE_STEPS = [
    # (lower bound of R², lower bound of accuracy percentage, grade)
    (0.7, 70.0, "Excellent"),
    (0.5, 50.0, "Good"),
    (0.3, 30.0, "Moderate"),
]
GRADE_ORDER = {"Excellent": 3, "Good": 2, "Moderate": 1, "Poor": 0}


def target_range(df: DataFrame, value: str, low: float = 0.01, high: float = 0.99) -> DataFrame:
    """One row: n_values, p01 and p99 = exact interpolated percentiles of ``value`` (null without values)."""
    q = group_quantiles(df.select(value), [], value, {"p01": low, "p99": high})
    one = df.sparkSession.range(1).select(F.lit(1).alias("_j"))
    out = one.join(q.withColumn("_j", F.lit(1)), "_j", "left").drop("_j")
    return out.select(F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"), "p01", "p99")


def sample_order(seed: int, *cols: str) -> Column:
    """A seeded pseudo-random order that ignores the values' meaning (hash of seed and row identity)."""
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])


def calibration_shift(scored: DataFrame, predicted: str, actual: str, sample_size: int = 100, seed: int = 42, ids=("post_id", "batch_id")) -> DataFrame:
    """One row: n_sample = min(sample_size, rows) and shift = mean(actual - predicted) over a seeded sample.

    The sample is the first ``sample_size`` rows in a seeded hash order, a
    top-k that Spark computes per partition before merging.
    """
    order = sample_order(seed, *ids)
    sample = scored.select((F.col(actual) - F.col(predicted)).alias("_d"), order.alias("_o"), *ids)
    top = sample.orderBy("_o", *ids).limit(sample_size)
    return top.agg(F.count("*").alias("n_sample"), F.avg("_d").alias("shift"))


def alignment_shift(scored: DataFrame, predicted: str, actual: str, reference: str | None = None) -> DataFrame:
    """One row: the constant that moves the mean prediction into the target's 1st-99th percentile range.

    0 when the mean prediction already lies within [p01, p99]; else mean
    actual minus mean prediction. ``reference`` names the column whose
    percentiles bound the range (default: ``actual``).
    """
    rng = one_row(target_range(scored, reference or actual))
    means = one_row(scored.agg(F.avg(predicted).alias("mp"), F.avg(actual).alias("ma")))
    p01, p99, mp, ma = rng["p01"], rng["p99"], means["mp"], means["ma"]
    if mp is None or p01 is None:
        shift = None
    elif p01 <= mp <= p99:
        shift = 0.0
    else:
        shift = ma - mp
    schema = T.StructType(
        [T.StructField(c, T.DoubleType()) for c in ("p01", "p99", "mean_predicted", "mean_actual", "shift")]
    )
    return scored.sparkSession.createDataFrame([(p01, p99, mp, ma, shift)], schema)


def apply_shift(scored: DataFrame, shift: DataFrame, predicted: str, out: str = "aligned") -> DataFrame:
    value = one_row(shift.select("shift"))["shift"]
    shifted = scored.withColumn("shift", F.lit(value).cast("double"))
    return shifted.withColumn(out, F.col(predicted) + F.col("shift"))


def regression_metrics(scored: DataFrame, predicted: str, actual: str) -> DataFrame:
    """One row: n, R² = 1 - SSE/SST, MAE, RMSE, Pearson r and its two-sided p-value."""
    err = F.col(predicted) - F.col(actual)
    agg = scored.agg(
        F.count("*").alias("n"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(actual) * F.count("*")).alias("_sst"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.covar_pop(predicted, actual).alias("_cov"),
        F.stddev_pop(predicted).alias("_sp"),
        F.stddev_pop(actual).alias("_sa"),
    )
    r = F.when((F.col("n") >= 2) & (F.col("_sp") > 0) & (F.col("_sa") > 0), F.col("_cov") / (F.col("_sp") * F.col("_sa")))
    r2 = (
        F.when(F.col("n") == 0, F.lit(None).cast("double"))
        .when(F.col("_sst") == 0, F.when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
        .otherwise(1.0 - F.col("_sse") / F.col("_sst"))
    )
    out = agg.select("n", r2.alias("r2"), "mae", "rmse", F.least(F.greatest(r, F.lit(-1.0)), F.lit(1.0)).alias("pearson_r"))
    row = out.first()
    p = pearson_p_value(row["pearson_r"], row["n"])
    schema = T.StructType(out.schema.fields + [T.StructField("p_value", T.DoubleType())])
    return scored.sparkSession.createDataFrame([(*row, p)], schema)


def confusion_counts(df: DataFrame, actual_flag: str, predicted_flag: str) -> DataFrame:
    """One row: tn, fp, fn, tp, all four always present."""
    a, p = F.col(actual_flag) == 1, F.col(predicted_flag) == 1
    return df.agg(
        F.count_if(~a & ~p).alias("tn"),
        F.count_if(~a & p).alias("fp"),
        F.count_if(a & ~p).alias("fn"),
        F.count_if(a & p).alias("tp"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_metrics(confusion: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, F1 (0 on a zero denominator), accuracy percentage = 100 * recall."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    out = confusion.select(
        _ratio(tp + tn, tp + tn + fp + fn).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        "tp",
        "fn",
    )
    f1 = F.when(F.col("precision") + F.col("recall") == 0, F.lit(0.0)).otherwise(
        2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))
    )
    return out.select(
        "accuracy",
        "precision",
        "recall",
        f1.alias("f1"),
        (F.col("recall") * 100.0).alias("accuracy_percentage"),
        (F.col("tp") + F.col("fn")).cast("long").alias("total_actual_trending"),
        F.col("tp").cast("long").alias("correctly_identified"),
    )


def grade(value: Column, pick: int) -> Column:
    out = None
    for step in GRADE_STEPS:
        cond = value >= F.lit(step[pick])
        out = F.when(cond, F.lit(step[2])) if out is None else out.when(cond, F.lit(step[2]))
    return out.otherwise(F.lit("Poor"))


def rank(g: Column) -> Column:
    return F.create_map(*[x for k, v in GRADE_ORDER.items() for x in (F.lit(k), F.lit(v))])[g]


def grades(metrics: DataFrame) -> DataFrame:
    """Grades of R² and of the trend accuracy percentage, the overall grade and scale notes.

    Overall is the lower of the two, with Poor reported as Needs Improvement.
    A strong correlation with negative R² points at a scale shift; a near-zero
    correlation at weak predictions.
    """
    r2g = grade(F.col("r2"), 0)
    accg = grade(F.col("accuracy_percentage"), 1)
    lower = F.when(rank(r2g) <= rank(accg), r2g).otherwise(accg)
    overall = F.when(lower == "Poor", F.lit("Needs Improvement")).otherwise(lower)
    note = (
        F.when((F.abs("pearson_r") > 0.3) & (F.col("r2") < 0), F.lit("scale shift"))
        .when(F.abs("pearson_r") < 0.1, F.lit("low correlation"))
    )
    return metrics.withColumns(
        {"r2_grade": r2g, "trend_grade": accg, "overall_grade": overall, "note": note}
    )
