"""Seeded train/test splits of exact size."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators import splits, trends
from reachlens.schema import POST_COLUMNS
from reachlens.sources import named_tables, tables

IDS = ["post_id", "batch_id"]


def split_posts(posts: DataFrame, pct: float = 70, seed: int = 42) -> DataFrame:
    """Every post once with ``split`` = 'train' for exactly floor(n * pct / 100) seeded rows, else 'test'."""
    if not 0 < pct < 100:
        raise ValueError("pct must lie strictly between 0 and 100")
    keyed = posts.withColumn("_key", splits.row_hash(seed, IDS))

    def quota(counts: dict[tuple, int]) -> dict[tuple, int]:
        return {(): splits.train_count(counts.get((), 0), pct)}

    cut = splits.exact_cut(keyed, "_key", quota, [], order=["_key", *IDS])
    return cut.select(*posts.columns, F.when(F.col("chosen"), "train").otherwise("test").alias("split"))


def split_train_test(
    spark: SparkSession, tables_dir: str, pct: float = 70, seed: int = 42, store: str = named_tables.STORE
) -> DataFrame:
    """Shuffle the raw posts with a seed, cut them into train and test raw tables of exact sizes.

    The posts are written once, and both tables are read from there. They replace
    those of an earlier split in ``store``.
    Rows equal in post and batch are copies, so their ids alone are shuffled.
    """
    labelled = split_posts(tables.raw_posts(spark, tables_dir), pct, seed)
    rows = named_tables.store_rows(spark, labelled, store, "posts_split", partition_by="split")
    for part, name in (("train", "train_data_raw"), ("test", "test_data_raw")):
        named_tables.publish(spark, store, name, f"SELECT {', '.join(POST_COLUMNS)} FROM {rows} WHERE split = '{part}'")
    return spark.table(rows).select(*POST_COLUMNS, "split")


def trending_labels(posts: DataFrame) -> DataFrame:
    rows = posts.withColumn("reach_log", fx.log_target("reach"))
    return trends.trending(rows, "reach_log", flag="trending")


def stratified_holdout(df: DataFrame, label: str, test_size: float = 0.2, seed: int = 42, key_columns: list[str] | None = None) -> DataFrame:
    """Adds ``split``: ceil(test_size * n) seeded 'test' rows, shared among label classes by largest remainder."""
    keyed = df.withColumn("_key", splits.row_hash(seed, key_columns or df.columns))

    def quotas(counts: dict[tuple, int]) -> dict[tuple, int]:
        return splits.holdout_quotas(counts, test_size)

    cut = splits.exact_cut(keyed, "_key", quotas, [label], order=["_key"])
    return cut.drop("_key").withColumn("split", F.when(F.col("chosen"), "test").otherwise("train")).drop("chosen")


def stratified_split(spark: SparkSession, tables_dir: str, test_size: float = 0.2, seed: int = 42) -> DataFrame:
    """Hold out a seeded fifth of the posts, shared among trending and non-trending posts in proportion."""
    posts = tables.raw_posts(spark, tables_dir)
    labelled = trending_labels(posts).select(*POST_COLUMNS, "trending")
    out = stratified_holdout(labelled, "trending", test_size, seed, key_columns=IDS)
    return out.select(*IDS, "trending", "split")
