"""Feature preparation jobs over the post tables."""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession

from reachlens.functions import features as fx
from reachlens.operators import prepare
from reachlens.operators.quantiles import approx_group_quantiles
from reachlens.schema import INTERACTIONS, LOG_LOG, NUMERIC_COLUMNS, ONE_HOT_SOURCES, TEXT_COLUMNS
from reachlens.sources import named_tables, tables

IDS = ["post_id", "batch_id"]
PROCESSED_COLUMNS = [
    "post_id",
    "platform",
    "post_type",
    "likes_log_log",
    "comments_log_log",
    "shares_log_log",
    "reach_log",
    "engagement_rate",
    "engagement_density",
]


def impute_median(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every numeric post column as double, nulls replaced by its exact median."""
    posts = tables.raw_posts(spark, tables_dir)
    medians = prepare.column_medians(posts, NUMERIC_COLUMNS)
    filled = prepare.fill_numeric(medians)
    return posts.select(*IDS, *[filled[c].alias(c) for c in NUMERIC_COLUMNS])


def approx_impute_median(spark: SparkSession, tables_dir: str, relative_error: float = 1e-4) -> DataFrame:
    """As ``impute_median`` with an approximate median whose rank error is at most ``relative_error * n``."""
    posts = tables.raw_posts(spark, tables_dir)
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in NUMERIC_COLUMNS)
    long = posts.selectExpr(f"stack({len(NUMERIC_COLUMNS)}, {pairs}) AS (column, value)")
    medians = {c: None for c in NUMERIC_COLUMNS}
    for row in approx_group_quantiles(long, ["column"], "value", {"median": 0.5}, relative_error=relative_error).collect():
        medians[row["column"]] = row["median"]
    filled = prepare.fill_numeric(medians)
    return posts.select(*IDS, *[filled[c].alias(c) for c in NUMERIC_COLUMNS])


def impute_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text post column with nulls replaced by the text 'None'."""
    posts = tables.raw_posts(spark, tables_dir)
    filled = prepare.fill_text(TEXT_COLUMNS)
    return posts.select(*IDS, *[filled[c].alias(c) for c in TEXT_COLUMNS])


def log_log_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = tables.raw_posts(spark, tables_dir)
    return posts.select(*IDS, *INTERACTIONS, *[fx.log_log(c).alias(n) for c, n in zip(INTERACTIONS, LOG_LOG)])


def log_target(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = tables.raw_posts(spark, tables_dir)
    return posts.select(*IDS, fx.log_target("reach").alias("reach_log"), fx.log_target("impressions").alias("impressions_log"))


def temporal_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour, day of week (Monday = 0) and weekend flag of each post's wall-clock timestamp."""
    posts = tables.raw_posts(spark, tables_dir)
    ts = "post_timestamp"
    return posts.select(
        *IDS,
        ts,
        fx.hour_of_day(ts).cast("int").alias("hour"),
        fx.day_of_week(ts).cast("int").alias("day_of_week"),
        fx.weekend_flag(ts).cast("int").alias("is_weekend"),
    )


def engagement_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    posts = tables.raw_posts(spark, tables_dir)
    return posts.select(*IDS, "reported_engagement_rate", fx.engagement_rate().alias("engagement_rate"))


def standard_scale_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audience age standardized with the mean and population deviation of the non-null ages."""
    posts = tables.raw_posts(spark, tables_dir)
    mean, std = prepare.age_scale(posts)
    return posts.select(*IDS, "audience_age", prepare.scaled("audience_age", mean, std).alias("age_scaled"))


def engagement_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total interactions over scaled audience age plus one (null where that is 0)."""
    posts = tables.raw_posts(spark, tables_dir)
    mean, std = prepare.age_scale(posts)
    z = prepare.scaled("audience_age", mean, std)
    return posts.select(*IDS, fx.engagement_density(z).alias("engagement_density"))


def one_hot_encode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 0/1 column per observed platform, post type and sentiment ('None' for missing), sorted by value."""
    posts = tables.raw_posts(spark, tables_dir)
    filled = posts.select(*IDS, *[e.alias(c) for c, e in prepare.fill_text(ONE_HOT_SOURCES).items()])
    vocab = prepare.vocabularies(filled, ONE_HOT_SOURCES)
    return filled.select(*IDS, *ONE_HOT_SOURCES, *prepare.one_hot_columns(vocab))


def save_preparation(spark: SparkSession, prep: prepare.Preparation, folder: str) -> None:
    """Store the fitted preparation as one JSON record beside the processed table (any shared file system)."""
    state = {"medians": prep.medians, "age_mean": prep.age_mean, "age_std": prep.age_std, "vocab": prep.vocab}
    record = spark.createDataFrame([(json.dumps(state, sort_keys=True),)], "state string")
    record.coalesce(1).write.mode("errorifexists").text(os.path.join(folder, "preparation"))


def load_preparation(spark: SparkSession, folder: str) -> prepare.Preparation:
    s = json.loads(spark.read.text(os.path.join(folder, "preparation")).first()["value"])
    return prepare.Preparation(s["medians"], s["age_mean"], s["age_std"], s["vocab"])


def processed_table(prep: prepare.Preparation, posts: DataFrame) -> DataFrame:
    """Prepared posts: the processed columns plus the one-hot columns of the fitted vocabulary."""
    out = prep.transform(posts, keep=["post_id"])
    return out.select(*PROCESSED_COLUMNS, *prep.one_hot_names())


def write_processed(spark: SparkSession, prep: prepare.Preparation, posts: DataFrame, store: str, name: str) -> DataFrame:
    """Keep the processed posts as table ``name`` of ``store``; its property ``folder`` leads to the fitted preparation."""
    folder = tables.fresh_dir(spark, "preparation")
    save_preparation(spark, prep, folder)
    return named_tables.write_table(spark, processed_table(prep, posts), store, name, folder=folder)


def prepare_train_features(spark: SparkSession, tables_dir: str, store: str = named_tables.STORE) -> DataFrame:
    """Fit preparation on raw training posts and write the processed train table.

    It is kept as ``train_data_processed`` of ``store``.
    """
    posts = tables.raw_posts(spark, tables_dir)
    prep = prepare.Preparation.fit(posts)
    table = write_processed(spark, prep, posts, store, "train_data_processed")
    return table.select(*PROCESSED_COLUMNS)


def prepare_test_features(
    spark: SparkSession, tables_dir: str, refit: bool = False, store: str = named_tables.STORE
) -> DataFrame:
    """Apply the preparation fitted on raw training posts to the new posts; write the processed test table.

    It is kept as ``test_data_processed`` of ``store``.
    ``refit=True`` fits medians, scaler and vocabulary on the new posts
    themselves instead, which leaks test statistics into the features.
    """
    posts = tables.new_posts(spark, tables_dir)
    prep = prepare.Preparation.fit(posts if refit else tables.raw_posts(spark, tables_dir))
    table = write_processed(spark, prep, posts, store, "test_data_processed")
    return table.select(*PROCESSED_COLUMNS)


def write_prepared(
    spark: SparkSession, train: DataFrame, test: DataFrame, store: str, refit_test: bool = False
) -> dict[str, DataFrame]:
    """Write ``train_data_processed`` and ``test_data_processed`` as tables of ``store``.

    One preparation is fitted on the raw training posts and applied to both,
    so test features use training medians, scaler and vocabulary (values
    unseen in training are 0 in every indicator column). The fitted
    preparation is stored beside the tables for later scoring.
    """
    train_prep = prepare.Preparation.fit(train)
    test_prep = prepare.Preparation.fit(test) if refit_test else train_prep
    return {
        "train_data_processed": write_processed(spark, train_prep, train, store, "train_data_processed"),
        "test_data_processed": write_processed(spark, test_prep, test, store, "test_data_processed"),
    }


def prepare_tables(spark: SparkSession, tables_dir: str, store: str, refit_test: bool = False) -> dict[str, DataFrame]:
    """``write_prepared`` of the raw and the new posts."""
    return write_prepared(spark, tables.raw_posts(spark, tables_dir), tables.new_posts(spark, tables_dir), store, refit_test)
