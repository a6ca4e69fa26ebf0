"""Jobs over saved training runs: reports, model choice, storage and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators import insights, runs
from reachlens.operators.lookup import side_by_side
from reachlens.schema import SEGMENT, WEIGHT_COLUMNS
from reachlens.sources import model_store, named_tables, tables


def _newest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return runs.latest_run(tables.model_weights(spark, tables_dir))


def weights_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest run's weights sorted by segment, normalized weights and R² to four places."""
    return insights.weights_table(_newest(spark, tables_dir))


def top_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five segments of the newest run with the highest in-sample R²."""
    return insights.top_segments(_newest(spark, tables_dir))


def platform_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.platform_statistics(_newest(spark, tables_dir))


def high_impact_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.high_impact_interactions(_newest(spark, tables_dir))


def dominance_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.dominance_patterns(_newest(spark, tables_dir))


def statistical_insights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.statistical_insights(_newest(spark, tables_dir))


def weight_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.weight_pivot(_newest(spark, tables_dir))


def weights_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    return insights.weights_long(_newest(spark, tables_dir))


def training_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, minimum and maximum in-sample R² of every saved run."""
    return insights.run_quality(tables.model_weights(spark, tables_dir))


def normalize_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved row's raw weights as absolute shares; null for older rows without raw weights."""
    w = tables.model_weights(spark, tables_dir)
    a, b, c = fx.normalized_weights("alpha_raw", "beta_raw", "gamma_raw")
    complete = F.col("alpha_raw").isNotNull() & F.col("beta_raw").isNotNull() & F.col("gamma_raw").isNotNull()
    return w.select(
        "run_id",
        *SEGMENT,
        "alpha_raw",
        "beta_raw",
        "gamma_raw",
        F.when(complete, a).alias("alpha_norm"),
        F.when(complete, b).alias("beta_norm"),
        F.when(complete, c).alias("gamma_norm"),
    )


def scoring_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scoring lookup of the newest run: coefficients to apply and whether a segment repeats."""
    return runs.scoring_lookup(_newest(spark, tables_dir))


def choose_family(weights: DataFrame) -> DataFrame:
    """Every row of the winning run among the newest linear and newest forest runs.

    The forest run wins only with a strictly higher mean R², or when it has
    scored rows and the linear run has none.
    """
    lin = runs.latest_run(weights, "linear")
    rf = runs.latest_run(weights, "rf")
    candidates = lin.unionByName(rf)
    score = candidates.groupBy("model_type").agg(F.avg("r_squared").alias("s"), F.count("r_squared").alias("n"))
    pick = score.agg(
        F.max(F.when(F.col("model_type") == "linear", F.col("s"))).alias("ls"),
        F.coalesce(F.max(F.when(F.col("model_type") == "linear", F.col("n"))), F.lit(0)).alias("ln"),
        F.max(F.when(F.col("model_type") == "rf", F.col("s"))).alias("rs"),
        F.coalesce(F.max(F.when(F.col("model_type") == "rf", F.col("n"))), F.lit(0)).alias("rn"),
    ).select(
        F.when((F.col("rn") > 0) & ((F.col("ln") == 0) | (F.col("rs") > F.col("ls"))), F.lit("rf"))
        .otherwise(F.lit("linear"))
        .alias("model_type")
    )
    return candidates.join(F.broadcast(pick), "model_type", "left_semi").select("run_id", *WEIGHT_COLUMNS)


def select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose one model family globally by the mean R² of the newest run of each."""
    return choose_family(tables.model_weights(spark, tables_dir))


def run_rows(weights: DataFrame, run_id: int | None = None) -> DataFrame:
    if run_id is None:
        return runs.latest_run(weights)
    return weights.where(F.col("run_id") == F.lit(run_id))


def load_training_results(
    spark: SparkSession,
    tables_dir: str,
    run_id: int | None = None,
    with_forests: bool = False,
    store: str = named_tables.STORE,
) -> DataFrame | model_store.SavedRun:
    """The 13 result columns of one saved run, exactly as stored; an empty run is an error.

    ``with_forests`` returns a ``SavedRun`` with these weights and the forests
    that ``save_training_results`` kept for the run in ``store``. If there are
    none, or one can't be read, it has the weights alone.
    """
    run = run_rows(tables.model_weights(spark, tables_dir), run_id)
    first = run.select("run_id").first()
    if first is None:
        raise ValueError(f"no saved weights for run {run_id if run_id is not None else '(newest)'}")
    rows = run.select(*WEIGHT_COLUMNS)
    if not with_forests:
        return rows
    return model_store.SavedRun(rows, model_store.load_forests(spark, store, model_store.run_name(first["run_id"])))


def save_training_results(
    spark: SparkSession,
    tables_dir: str,
    run_id: int | None = None,
    store: str = named_tables.STORE,
    forests: dict | None = None,
) -> DataFrame:
    """Store one run's weights as a table and headed CSV, and its ``forests`` by segment if it has any; read the table back.

    The save is named by its run and replaces an earlier one of the same run in
    ``store``.
    """
    run = run_rows(tables.model_weights(spark, tables_dir), run_id)
    first = run.select("run_id").first()
    name = model_store.run_name(first["run_id"] if first else run_id)
    model_store.save_run(spark, run.select(*WEIGHT_COLUMNS), store, name, forests)
    return model_store.load_run(spark, store, name).weights


def distinct_segments(posts: DataFrame) -> DataFrame:
    """Distinct segments of posts as in the prepared test table (a null key is the text 'None')."""
    return posts.select(*[F.coalesce(F.col(c), F.lit("None")).alias(c) for c in SEGMENT]).distinct()


def run_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Segments of the newest run against segments of the test posts, and training R² statistics."""
    run = _newest(spark, tables_dir)
    trained = run.select(*SEGMENT).distinct()
    tested = distinct_segments(tables.new_posts(spark, tables_dir))
    missing = tested.join(trained, SEGMENT, "left_anti")
    r2 = run.agg(F.avg("r_squared").alias("r2_mean"), F.min("r_squared").alias("r2_min"), F.max("r_squared").alias("r2_max"))
    return side_by_side(
        trained.agg(F.count("*").alias("n_trained_segments")),
        tested.agg(F.count("*").alias("n_test_segments")),
        missing.agg(
            F.count("*").alias("n_missing_segments"),
            F.array_sort(F.collect_list(F.concat_ws("|", "platform", "post_type"))).alias("missing_segments"),
        ),
        r2,
    )


def segment_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per segment in the newest run or the test posts: whether each has it, and the test row count."""
    trained = _newest(spark, tables_dir).select(*SEGMENT).distinct().withColumn("in_train", F.lit(True))
    posts = tables.new_posts(spark, tables_dir).where(F.col("platform").isNotNull() & F.col("post_type").isNotNull())
    tested = posts.groupBy(*SEGMENT).agg(F.count("*").alias("test_rows")).withColumn("in_test", F.lit(True))
    both = trained.join(tested, SEGMENT, "full")
    return both.select(
        *SEGMENT,
        F.coalesce("in_train", F.lit(False)).alias("in_train"),
        F.coalesce("in_test", F.lit(False)).alias("in_test"),
        F.coalesce("test_rows", F.lit(0)).cast("long").alias("test_rows"),
    )
