"""Scoring new posts with saved weights and validating the predictions against their reach."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators import forests, runs, scoring, trends, validation
from reachlens.operators.lookup import bounded_lookup, one_row, side_by_side
from reachlens.operators.quantiles import approx_group_quantiles, group_quantiles
from reachlens.plans.forest_inputs import with_forest_features
from reachlens.schema import LOG_LOG, SEGMENT
from reachlens.sources import model_store, named_tables, tables

IDS = ["post_id", "batch_id"]


def scored_rows(posts: DataFrame, run: DataFrame) -> DataFrame:
    """Posts with reach, scored by the run: ``actual`` = ln(reach + 1) and ``predicted``.

    Posts of unknown segments keep their 0.0 prediction; matched posts whose
    prediction is undefined (a null or negative count) are dropped.
    """
    with_reach = posts.where(F.col("reach").isNotNull())
    scored = scoring.score_with_run(with_reach, run, out="predicted")
    return scored.where(F.col("predicted").isNotNull()).withColumn("actual", fx.log_target("reach"))


def held_out_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = runs.latest_run(tables.model_weights(spark, tables_dir), "linear")
    return scored_rows(tables.new_posts(spark, tables_dir), run)


def score_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the new posts with the newest linear run; unknown segments score 0."""
    run = runs.latest_run(tables.model_weights(spark, tables_dir), "linear")
    scored = scoring.score_with_run(tables.new_posts(spark, tables_dir), run)
    return scored.select(*IDS, *SEGMENT, "matched", "score")


def score_linear(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the new posts with the newest run of either family, its weights used as coefficients."""
    run = runs.latest_run(tables.model_weights(spark, tables_dir))
    scored = scoring.score_with_run(tables.new_posts(spark, tables_dir), run)
    return scored.select(*IDS, "matched", "score")


def _train_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    train = scoring.with_log_features(tables.raw_posts(spark, tables_dir).select("likes", "comments", "shares"))
    return scoring.training_ranges(train)


def clip_to_train_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New-post log-log features clamped to the global training range, with the count of clamped cells."""
    test = scoring.with_log_features(tables.new_posts(spark, tables_dir).select(*IDS, "likes", "comments", "shares"))
    clipped = scoring.clip_to_ranges(test, _train_ranges(spark, tables_dir))
    return clipped.select(*IDS, *LOG_LOG, "n_clipped")


def feature_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model feature, how many new-post values fall outside the training range."""
    test = scoring.with_log_features(tables.new_posts(spark, tables_dir).select("likes", "comments", "shares"))
    return scoring.drift_report(test, _train_ranges(spark, tables_dir))


def feature_drift_by_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment of the new posts and model feature, how many values fall outside the segment's training range."""
    keyed = [F.col(c).isNotNull() for c in SEGMENT]
    features = lambda posts: scoring.with_log_features(posts.where(keyed[0] & keyed[1])).select(*SEGMENT, *LOG_LOG)
    ranges = scoring.training_ranges(features(tables.raw_posts(spark, tables_dir)).groupBy(*SEGMENT))
    return scoring.segment_drift(features(tables.new_posts(spark, tables_dir)), bounded_lookup(ranges))


def target_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """1st and 99th percentiles of the newest run's target over the new posts."""
    run = runs.latest_run(tables.model_weights(spark, tables_dir))
    target = run.agg(F.max("target_col").alias("target_col"))
    target_col = one_row(target)["target_col"]
    value = fx.engagement_rate() if target_col == "engagement_rate" else fx.log_target("reach")
    rng = validation.target_range(tables.new_posts(spark, tables_dir).select(value.alias("target")), "target")
    return side_by_side(target, rng)


def approx_target_range(spark: SparkSession, tables_dir: str, relative_error: float = 1e-4) -> DataFrame:
    """Sketch-based 1st and 99th percentiles of the new posts' log reach; n_values exact."""
    values = tables.new_posts(spark, tables_dir).select(fx.log_target("reach").alias("v"))
    q = approx_group_quantiles(values, [], "v", {"p01": 0.01, "p99": 0.99}, relative_error=relative_error)
    return q.select(F.col("n_values").cast("long"), "p01", "p99")


def calibrate_intercept(spark: SparkSession, tables_dir: str, sample_size: int = 100, seed: int = 42) -> DataFrame:
    """Mean of actual minus predicted log reach over a seeded sample of up to ``sample_size`` scored posts."""
    shift = validation.calibration_shift(held_out_scores(spark, tables_dir), "predicted", "actual", sample_size, seed)
    return shift.select(F.col("n_sample").cast("long"), F.when(F.col("n_sample") > 0, F.col("shift")).alias("shift"))


def aligned_scores(scored: DataFrame) -> DataFrame:
    shift = validation.alignment_shift(scored, "predicted", "actual")
    return validation.apply_shift(scored, shift, "predicted")


def align_scale(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test predictions shifted by one constant when their mean is outside the target's 1st-99th range."""
    return aligned_scores(held_out_scores(spark, tables_dir)).select(*IDS, "actual", "predicted", "aligned", "shift")


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R², MAE, RMSE, Pearson r and p-value of predicted against actual log reach."""
    return validation.regression_metrics(held_out_scores(spark, tables_dir), "predicted", "actual")


def flag_columns(df: DataFrame, values: dict[str, str], percentile: float = trends.TREND_PERCENTILE) -> DataFrame:
    """Per-segment trending flags of several value columns, with one quantile pass for all of them."""
    stacked = ", ".join(f"'{flag}', `{v}`" for flag, v in values.items())
    long = df.where(F.col("platform").isNotNull() & F.col("post_type").isNotNull()).selectExpr(
        *SEGMENT, f"stack({len(values)}, {stacked}) AS (_which, _v)"
    )
    q = group_quantiles(long, SEGMENT + ["_which"], "_v", {"threshold": percentile / 100.0})
    out = df
    for flag, v in values.items():
        t = q.where(F.col("_which") == flag).select(*SEGMENT, F.col("threshold").alias(f"_t_{flag}"))
        out = out.join(t, SEGMENT, "left").withColumn(
            flag, F.when(F.col(v) >= F.col(f"_t_{flag}"), 1).otherwise(0).cast("int")
        ).drop(f"_t_{flag}")
    return out


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of actual against predicted trending flags of the test posts."""
    flagged = flag_columns(held_out_scores(spark, tables_dir), {"actual_trending": "actual", "predicted_trending": "predicted"})
    return validation.confusion_counts(flagged, "actual_trending", "predicted_trending")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of predicted against actual trending flags."""
    flagged = flag_columns(held_out_scores(spark, tables_dir), {"actual_trending": "actual", "predicted_trending": "predicted"})
    return validation.classification_metrics(validation.confusion_counts(flagged, "actual_trending", "predicted_trending"))


def prediction_samples(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` scored posts by id with errors, and means and scale ratio over those rows."""
    first = held_out_scores(spark, tables_dir).orderBy(*IDS).limit(n).select(*IDS, "actual", "predicted")
    whole = Window.partitionBy()
    first = first.withColumns(
        {"mean_actual": F.avg("actual").over(whole), "mean_predicted": F.avg("predicted").over(whole)}
    )
    diff = F.col("predicted") - F.col("actual")
    return first.select(
        *IDS,
        "actual",
        "predicted",
        diff.alias("difference"),
        (100.0 * F.abs(diff) / (F.abs("actual") + 1e-10)).alias("error_pct"),
        "mean_actual",
        "mean_predicted",
        (F.col("mean_predicted") / (F.col("mean_actual") + 1e-10)).alias("scale_ratio"),
    )


def prediction_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scatter plot's data: (actual, predicted) pairs, the shared axis range and R²."""
    scored = held_out_scores(spark, tables_dir).select(*IDS, "actual", "predicted")
    r2 = one_row(validation.regression_metrics(scored, "predicted", "actual"))["r2"]
    bounds = one_row(scored.agg(
        F.least(F.min("actual"), F.min("predicted")).alias("axis_min"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("axis_max"),
    ))
    return scored.select(
        *IDS, "actual", "predicted",
        F.lit(bounds["axis_min"]).cast("double").alias("axis_min"),
        F.lit(bounds["axis_max"]).cast("double").alias("axis_max"),
        F.lit(r2).cast("double").alias("r2"),
    )


def flagged_aligned(scored: DataFrame) -> DataFrame:
    aligned = aligned_scores(scored)
    return flag_columns(aligned, {"actual_trending": "actual", "predicted_trending": "aligned"})


def score_and_flag(scored: DataFrame) -> DataFrame:
    aligned = aligned_scores(scored)
    return flag_columns(aligned, {"predicted_trending": "aligned"})


def score_and_flag_new_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Production scoring: predict, align to the test range, flag predicted trending posts, write the table."""
    out = score_and_flag(held_out_scores(spark, tables_dir)).select(
        *IDS, *SEGMENT, "predicted", "aligned", "predicted_trending"
    )
    folder = tables.fresh_dir(spark, "scored_test")
    out.write.mode("errorifexists").parquet(folder)
    return spark.read.parquet(folder)


def grade_table(flagged: DataFrame) -> DataFrame:
    metrics = validation.regression_metrics(flagged, "aligned", "actual")
    cls = validation.classification_metrics(validation.confusion_counts(flagged, "actual_trending", "predicted_trending"))
    return validation.grades(side_by_side(metrics, cls))


def validation_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grades of the aligned predictions' R² and of the trend recall, and the overall grade."""
    graded = grade_table(flagged_aligned(held_out_scores(spark, tables_dir)))
    return graded.select(
        "n", "r2", "pearson_r", "accuracy_percentage", "r2_grade", "trend_grade", "overall_grade", "note"
    )


def validate_engagement_model(
    spark: SparkSession,
    tables_dir: str,
    clip_outliers: bool = True,
    model_type: str | None = None,
    metric_col: str | None = None,
    store: str = named_tables.STORE,
) -> DataFrame:
    """Validate the newest saved run on the new posts in one summary row.

    Coverage of test segments, features clamped to the training range,
    predictions aligned to scale, regression metrics, trend metrics and grades.
    Predictions are measured against the target the run was trained on
    (``metric_col`` overrides it, e.g. ``"reach_log"``); ``model_type``
    restricts the choice of run to one family. A forest run predicts with the
    forests that ``save_training_results`` kept for it in ``store``; only if there
    are none, its importances are applied like coefficients. The scored table is
    written once and every metric reads it back, which also cuts the lineage.
    """
    weights = tables.model_weights(spark, tables_dir)
    run = runs.latest_run(weights, model_type)
    about_run = one_row(run.agg(F.max("target_col").alias("target"), F.max("run_id").alias("id"), F.max("model_type").alias("family")))
    trained_on = about_run["target"] or "reach_log"
    models = model_store.load_forests(spark, store, model_store.run_name(about_run["id"])) if about_run["family"] == "rf" else {}
    target = metric_col or trained_on
    actual = fx.engagement_rate() if target == "engagement_rate" else fx.log_target("reach")
    posts = tables.new_posts(spark, tables_dir).where(F.col("reach").isNotNull())
    if models:
        feats = with_forest_features(spark, tables_dir, posts).withColumn("n_clipped", F.lit(0))
        if clip_outliers:
            feats = scoring.clip_to_ranges(feats, _train_ranges(spark, tables_dir))
        scored = forests.score_all(feats, models, out="predicted").withColumn("actual", actual)
        scored = scored.select(*IDS, *SEGMENT, "actual", "predicted", "n_clipped", F.col("by_forest").alias("matched"))
    elif clip_outliers:
        feats = scoring.with_log_features(posts)
        clipped = scoring.clip_to_ranges(feats, _train_ranges(spark, tables_dir))
        lookup = runs.unique_segments(runs.scoring_lookup(run)).drop("model_type").withColumn("_hit", F.lit(True))
        scored = clipped.join(bounded_lookup(lookup), SEGMENT, "left")
        scored = scored.withColumn(
            "predicted", F.when(F.col("_hit").isNotNull(), scoring.linear_score()).otherwise(F.lit(0.0))
        ).where(F.col("predicted").isNotNull()).withColumn("actual", actual)
        scored = scored.withColumn("matched", F.col("_hit").isNotNull())
        scored = scored.select(*IDS, *SEGMENT, "actual", "predicted", "n_clipped", "matched")
    else:
        scored = scored_rows(posts, run).withColumn("actual", actual)
        scored = scored.select(*IDS, *SEGMENT, "actual", "predicted", F.lit(0).alias("n_clipped"), "matched")
    scored = scored.where(F.col("actual").isNotNull())  # nothing to measure a prediction against
    folder = tables.fresh_dir(spark, "validation")
    scored.write.mode("errorifexists").parquet(os.path.join(folder, "scored"))
    scored = spark.read.parquet(os.path.join(folder, "scored"))

    shift = validation.alignment_shift(scored, "predicted", "actual")
    aligned = validation.apply_shift(scored, shift, "predicted")
    flagged = flag_columns(aligned, {"actual_trending": "actual", "predicted_trending": "aligned"})
    graded = grade_table(flagged)
    trained = run.select(*SEGMENT).distinct()
    tested = tables.new_posts(spark, tables_dir).select(
        *[F.coalesce(F.col(c), F.lit("None")).alias(c) for c in SEGMENT]
    ).distinct()
    coverage = tested.join(trained, SEGMENT, "left_anti").agg(F.count("*").alias("n_missing_segments"))
    clip = scored.agg(
        F.sum("n_clipped").cast("long").alias("n_clipped_cells"),
        F.count_if(~F.col("matched")).alias("n_unmatched_rows"),
    )
    about = spark.createDataFrame([(trained_on, target)], "trained_target string, metric_target string")
    return side_by_side(about, coverage, clip, shift.select("p01", "p99", "mean_predicted", "mean_actual", "shift"), graded)
