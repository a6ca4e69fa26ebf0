"""End-to-end jobs: train both model families, choose one, save, report; the scheduled refresh."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.operators import forests, insights, prepare, trends
from reachlens.operators.lookup import side_by_side
from reachlens.operators.segments import MIN_SAMPLES, linear_weights
from reachlens.plans import validation as validation_jobs
from reachlens.plans.features import processed_table, save_preparation
from reachlens.plans.splits import split_posts
from reachlens.schema import LOG_LOG, SEGMENT, WEIGHT_COLUMNS
from reachlens.sources import ingest, model_store, named_tables, tables


def prepared_training_rows(spark: SparkSession, posts: DataFrame, folder: str) -> tuple[DataFrame, prepare.Preparation]:
    """Fit preparation, write the processed train table and read it back (cutting the lineage)."""
    prep = prepare.Preparation.fit(posts)
    path = os.path.join(folder, "processed_train")
    processed_table(prep, posts).write.mode("errorifexists").parquet(path)
    save_preparation(spark, prep, folder)
    rows = spark.read.parquet(path)
    for c in LOG_LOG:
        rows = rows.where(F.col(c).isNotNull())
    return rows, prep


def mean_r2(weights: DataFrame) -> tuple[float | None, int]:
    row = weights.agg(F.avg("r_squared").alias("m"), F.count("r_squared").alias("n")).first()
    return row["m"], row["n"]


def train_models(
    spark: SparkSession,
    posts: DataFrame,
    folder: str,
    num_trees: int = forests.NUM_TREES,
    max_depth: int = forests.MAX_DEPTH,
    min_samples: int = MIN_SAMPLES,
    store: str = named_tables.STORE,
) -> dict:
    """Fit linear and forest weights per segment on one prepared table and choose one family.

    The forest family wins only with a strictly higher unweighted mean R².
    Saves the chosen weights (table and headed CSV, forests when they win)
    as ``training_results`` of ``store``, and writes the
    trend and insight reports to ``folder``.
    """
    rows, prep = prepared_training_rows(spark, posts, folder)
    lin = linear_weights(rows, "reach_log", min_samples)
    lin = spark.createDataFrame(lin.collect(), lin.schema)
    rf, models = forests.fit_segment_forests(
        rows, "engagement_rate", num_trees=num_trees, max_depth=max_depth, min_samples=min_samples
    )
    lin_r2, lin_n = mean_r2(lin)
    rf_r2, rf_n = mean_r2(rf)
    forest_wins = rf_n > 0 and (lin_n == 0 or rf_r2 > lin_r2)
    chosen = rf if forest_wins else lin
    version = model_store.save_run(spark, chosen, store, forests=models if forest_wins else None)

    reports = os.path.join(folder, "reports")
    flagged = trends.trending(rows.select("post_id", *SEGMENT, *LOG_LOG, "reach_log"), "reach_log")
    scored = trends.weighted_score(trends.segment_weights_or_default(trends.segment_zscores(flagged, LOG_LOG), chosen))
    scored.write.mode("errorifexists").parquet(os.path.join(reports, "trends"))
    top = trends.top_per_group(
        spark.read.parquet(os.path.join(reports, "trends")).where(F.col("is_trending") == 1),
        "platform",
        [F.col("reach_log").desc(), F.col("post_id").asc()],
    )
    top.write.mode("errorifexists").parquet(os.path.join(reports, "top_posts"))
    insights.statistical_insights(chosen).write.mode("errorifexists").parquet(os.path.join(reports, "insights"))
    insights.weights_table(chosen).write.mode("errorifexists").parquet(os.path.join(reports, "weights_table"))
    return {
        "weights": chosen,
        "forests": models if forest_wins else {},
        "model_type": "rf" if forest_wins else "linear",
        "linear_mean_r2": lin_r2,
        "rf_mean_r2": rf_r2,
        "preparation": prep,
        "saved": version,
        "processed_rows": rows,
    }


def train_engagement_model(spark: SparkSession, tables_dir: str, store: str = named_tables.STORE) -> DataFrame:
    """Fit both families per segment on the raw training posts, choose one, save weights and reports.

    The run is kept as ``training_results`` of ``store``.
    """
    train_models(spark, tables.raw_posts(spark, tables_dir), tables.fresh_dir(spark, "training"), store=store)
    return model_store.load_run(spark, store).weights.select(*WEIGHT_COLUMNS)


SUMMARY = T.StructType(
    [
        T.StructField("run_folder", T.StringType()),
        T.StructField("n_train_rows", T.LongType()),
        T.StructField("n_holdout_rows", T.LongType()),
        T.StructField("n_new_rows", T.LongType()),
        T.StructField("model_type", T.StringType()),
        T.StructField("n_segments", T.LongType()),
        T.StructField("linear_mean_r2", T.DoubleType()),
        T.StructField("rf_mean_r2", T.DoubleType()),
    ]
)


def refresh(
    spark: SparkSession,
    manifest: DataFrame,
    exports_root: str,
    pct: float = 70,
    seed: int = 42,
    readers: dict | None = None,
    num_trees: int = forests.NUM_TREES,
    max_depth: int = forests.MAX_DEPTH,
    store: str | None = None,
) -> DataFrame:
    """Scheduled refresh: land exports, split, prepare, retrain both families, choose, validate, save.

    Returns one summary row of the run with the validation metrics of the
    held-out part of the training posts and of the landed test posts; both
    scored tables are written beside the run. Landed posts, split and weights are
    tables of ``store``, by default a new one for each run.
    """
    folder = tables.fresh_dir(spark, "refresh")
    store = store or named_tables.new_store("refresh")
    train_raw = ingest.ingest_exports(spark, manifest, exports_root, "train", store, "train_data_raw", readers=readers)
    new_raw = ingest.ingest_exports(spark, manifest, exports_root, "test", store, "test_data_raw", readers=readers)
    labelled = split_posts(train_raw, pct, seed)
    split = spark.table(named_tables.store_rows(spark, labelled, store, "posts_split", partition_by="split"))
    train = split.where(F.col("split") == "train").drop("split")
    holdout = split.where(F.col("split") == "test").drop("split")
    result = train_models(spark, train, folder, num_trees=num_trees, max_depth=max_depth, store=store)

    def graded_on(posts: DataFrame, name: str) -> DataFrame:
        """Score the posts of known reach with the chosen model, write them, and grade the aligned predictions."""
        posts = posts.where(F.col("reach").isNotNull())
        if result["model_type"] == "rf":
            prepared = result["preparation"].transform(posts, keep=["post_id", "batch_id"], one_hot=False)
            scored = forests.score_all(prepared, result["forests"], out="predicted")
            scored = scored.withColumn("actual", F.col("engagement_rate"))
        else:
            scored = validation_jobs.scored_rows(posts, result["weights"])
        path = os.path.join(folder, "scored", name)
        scored.select("post_id", "batch_id", *SEGMENT, "actual", "predicted").write.mode("errorifexists").parquet(path)
        graded = validation_jobs.grade_table(validation_jobs.flagged_aligned(spark.read.parquet(path)))
        return graded.select(
            *[F.col(c).alias(f"{name}_{c}") for c in ("r2", "accuracy_percentage", "overall_grade")]
        )

    summary = spark.createDataFrame(
        [
            (
                folder,
                train.count(),
                holdout.count(),
                new_raw.count(),
                result["model_type"],
                result["weights"].count(),
                result["linear_mean_r2"],
                result["rf_mean_r2"],
            )
        ],
        SUMMARY,
    )
    return side_by_side(summary, graded_on(holdout, "holdout"), graded_on(new_raw, "new"))
