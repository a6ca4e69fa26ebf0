"""Jobs over the stored post tables: reconciliation, latest versions, caller SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators.merge import merge_batch
from reachlens.schema import POST_COLUMNS
from reachlens.sources import named_tables, tables

CURRENT_POSTS = "current_posts"
POST_TABLES = ("raw_posts", "new_posts", "load_batches", "model_weights")


def batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each delivered file's declared row count against the rows that landed from it."""
    batches = tables.load_batches(spark, tables_dir)
    posts = tables.raw_posts(spark, tables_dir).select("batch_id", "post_id", F.lit("train").alias("data_source")).unionByName(
        tables.new_posts(spark, tables_dir).select("batch_id", "post_id", F.lit("test").alias("data_source"))
    )
    landed = posts.groupBy("batch_id", "data_source").agg(
        F.count("*").alias("landed_rows"), F.count_distinct("post_id").alias("distinct_posts")
    )
    out = batches.join(landed, ["batch_id", "data_source"], "left")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("long")
    status = (
        F.when(F.col("declared_rows").isNull(), F.lit("undeclared"))
        .when(F.col("declared_rows") == landed_rows, F.lit("match"))
        .otherwise(F.lit("mismatch"))
    )
    return out.select(
        "batch_id",
        "data_source",
        "declared_rows",
        landed_rows.alias("landed_rows"),
        F.coalesce("distinct_posts", F.lit(0)).cast("long").alias("distinct_posts"),
        status.alias("status"),
    )


def delivered_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.raw_posts(spark, tables_dir).unionByName(tables.new_posts(spark, tables_dir))


def merge_into_current(spark: SparkSession, posts: DataFrame, store: str) -> DataFrame:
    """Upsert delivered posts into table ``current_posts`` of ``store``, which keeps each post at its latest version.

    Merging the same posts again, or exports in another order, gives the same table.
    """
    current = named_tables.read_table(spark, store, CURRENT_POSTS) if named_tables.table_exists(spark, store, CURRENT_POSTS) else None
    return named_tables.write_table(spark, merge_batch(current, posts), store, CURRENT_POSTS).select(*POST_COLUMNS)


def merge_latest_posts(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Every delivered export merged into one current-posts table, of ``store`` or of a new one."""
    return merge_into_current(spark, delivered_posts(spark, tables_dir), store or named_tables.new_store("merge"))


def sql_over(spark: SparkSession, sql: str, frames: dict[str, DataFrame]) -> DataFrame:
    """Run caller SQL (Spark SQL) over ``frames``, which are views by their names only while it is analysed.

    A statement that names a table that does not exist fails with Spark's
    analysis error.
    """
    try:
        for name, df in frames.items():
            df.createOrReplaceTempView(name)
        return spark.sql(sql)
    finally:
        for name in frames:
            spark.catalog.dropTempView(name)


def run_sql(spark: SparkSession, sql: str, tables_dir: str, names=POST_TABLES) -> DataFrame:
    """Run caller SQL over the delivered tables."""
    return sql_over(spark, sql, {name: tables.read_table(spark, tables_dir, name) for name in names})


LIKES_OVER_100 = "SELECT * FROM raw_posts WHERE likes > 100"


def query_posts_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documented example of caller SQL: every raw post with more than 100 likes."""
    return run_sql(spark, LIKES_OVER_100, tables_dir, ("raw_posts",))
