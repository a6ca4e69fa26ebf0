"""Jobs that build on each other through named tables in a store, and SQL over all of these.

The store holds the raw tables ``train_data_raw`` and ``test_data_raw``, the
processed ones ``train_data_processed`` and ``test_data_processed``, and the
saved weights ``training_results``. A job run again replaces what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators import scoring, validation
from reachlens.operators.lookup import bounded_lookup, side_by_side
from reachlens.operators.segments import linear_weights
from reachlens.plans.features import prepare_tables, write_prepared
from reachlens.plans.tables import sql_over
from reachlens.plans.validation import flagged_aligned, grade_table
from reachlens.schema import LOG_LOG, SEGMENT
from reachlens.sources import model_store, named_tables, tables


def prepare_and_train(spark: SparkSession, store: str) -> None:
    """Write the processed tables of the stored raw ones, and save linear weights fitted on the processed training posts."""
    write_prepared(spark, named_tables.read_table(spark, store, "train_data_raw"), named_tables.read_table(spark, store, "test_data_raw"), store)
    train_stored(spark, store)


def train_stored(spark: SparkSession, store: str) -> None:
    """Save the segment weights of the processed training posts as ``training_results``."""
    model_store.save_run(spark, linear_weights(named_tables.read_table(spark, store, "train_data_processed")), store)


def stored_tables(spark: SparkSession, store: str) -> DataFrame:
    """The tables that the store holds, with their rows."""
    rows = [(name, named_tables.read_table(spark, store, name).count()) for name in named_tables.table_names(spark, store)]
    return spark.createDataFrame(rows, "table_name string, n_rows long")


def query_store(spark: SparkSession, store: str, sql: str) -> DataFrame:
    """Run caller SQL (Spark SQL) over all tables of the store."""
    return sql_over(spark, sql, {name: named_tables.read_table(spark, store, name) for name in named_tables.table_names(spark, store)})


#: The test posts' segments with the weights that training gave them.
SEGMENT_REACH = """
SELECT platform, post_type, n_posts, mean_reach_log, alpha_likes, beta_comments, gamma_shares
FROM (
    SELECT platform, post_type, count(*) AS n_posts, avg(reach_log) AS mean_reach_log
    FROM test_data_processed
    GROUP BY platform, post_type
)
LEFT JOIN training_results USING (platform, post_type)
"""


def validate_stored(spark: SparkSession, store: str) -> DataFrame:
    """One row that grades the saved weights on the processed test posts.

    Features are clamped to their range in training. Posts of a segment without
    weights are predicted as 0.0; posts with an undefined feature or reach are
    left out.
    """
    weights = model_store.load_run(spark, store).weights
    coefficients = weights.select(
        *SEGMENT, F.col("alpha_raw").alias("alpha"), F.col("beta_raw").alias("beta"), F.col("gamma_raw").alias("gamma"), "intercept"
    )
    ranges = scoring.training_ranges(named_tables.read_table(spark, store, "train_data_processed"))
    test = named_tables.read_table(spark, store, "test_data_processed").select(*SEGMENT, *LOG_LOG, F.col("reach_log").alias("actual"))
    clipped = scoring.clip_to_ranges(test, ranges)
    scored = clipped.join(bounded_lookup(coefficients), SEGMENT, "left").select(
        *SEGMENT,
        "actual",
        "n_clipped",
        F.col("intercept").isNotNull().alias("matched"),
        F.when(F.col("intercept").isNull(), 0.0).otherwise(scoring.linear_score()).alias("predicted"),
        (F.greatest(*[F.col(c).isNull() for c in [*LOG_LOG, "actual"]])).alias("undefined"),
    )
    scored = tables.saved(scored, "stored_validation")
    graded = scored.where(~F.col("undefined"))
    return side_by_side(
        weights.agg(F.count("*").alias("n_segments")),
        graded.agg(F.count("*").alias("n_test"), F.count_if(~F.col("matched")).alias("n_unmatched")),
        scored.agg(F.coalesce(F.sum("n_clipped"), F.lit(0)).cast("long").alias("n_clipped")),
        validation.alignment_shift(graded, "predicted", "actual").select("shift"),
        grade_table(flagged_aligned(graded)).select("r2", "mae", "rmse", "pearson_r", "precision", "recall", "overall_grade"),
    )


def train_and_validate(spark: SparkSession, tables_dir: str, store: str = named_tables.STORE) -> DataFrame:
    """Prepare the delivered posts, train on the stored table, save the weights and validate them as read back."""
    prepare_tables(spark, tables_dir, store)
    train_stored(spark, store)
    return validate_stored(spark, store)
