"""Structured Streaming jobs over a folder of delivered post export files.

The source is Spark's file stream: new Parquet files in the folder are taken
oldest first (by modification time, which is delivery order), a bounded number
per micro-batch. A stopped job started again with the same checkpoint resumes
where it stopped.

What a job keeps of a micro-batch is a partition of its own, and a file that has
rows there is left out when it is read again. So neither a repeated micro-batch nor
a new checkpoint changes a table, and results equal those of a batch job over all
files. The number of files that a table takes up grows with the micro-batches, not
with the exports, which can be many and small.

Micro-batches only add their own files. What combines the rows of many
files, such as thresholds and weights, is worked out from small tables of
counts and sums when it is read, and so is always current.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reachlens.functions import features as fx
from reachlens.operators import trends
from reachlens.operators.least_squares import group_moments, merge_moments, solve_moments
from reachlens.operators.lookup import bounded_lookup
from reachlens.operators.merge import latest_versions
from reachlens.operators.quantiles import group_quantiles
from reachlens.operators.segments import MIN_SAMPLES, model_rows, with_normalized
from reachlens.schema import LOG_LOG, POSTS, SEGMENT
from reachlens.sources.named_tables import Deliveries

#: Export files in a micro-batch at most, about 2,000 posts each. Each micro-batch takes some seconds, however little it holds.
FILES_PER_TRIGGER = 1000

FILE = T.StructField("file", T.StringType())
_PART = ["file", *SEGMENT]
_KEYS = [FILE, *[POSTS[c] for c in SEGMENT]]
LANDED = T.StructType([*POSTS.fields, T.StructField("export_file", T.StringType())])
MOMENTS = T.StructType(
    [
        *_KEYS,
        T.StructField("n", T.LongType()),
        *[T.StructField(f"m_{i}", T.DoubleType()) for i in (0, 1, 2, "y")],
        *[T.StructField(f"s_{i}_{j}", T.DoubleType()) for i, j in itertools.combinations_with_replacement(range(3), 2)],
        *[T.StructField(f"c_{i}", T.DoubleType()) for i in range(3)],
        T.StructField("v_y", T.DoubleType()),
    ]
)
REACH_LOG = T.StructField("reach_log", T.DoubleType())
REACHES = T.StructType([POSTS["post_id"], POSTS["batch_id"], *_KEYS, REACH_LOG])
COUNTS = T.StructType([*_KEYS, REACH_LOG, T.StructField("n", T.LongType())])


def post_stream(spark: SparkSession, source_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """The export files of ``source_dir`` as a stream of post rows with the name of their ``file``, oldest file first.

    ``export_file`` also tells which export's part of the file a row belongs to.
    """
    return (
        spark.readStream.schema(POSTS)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        # By default a file a week older than the newest one seen would be passed over.
        .option("maxFileAge", "36500d")
        .parquet(source_dir)
        .select("*", F.col("_metadata.file_name").alias("file"))
        .withColumn("export_file", F.concat(F.coalesce(F.col("batch_id").cast("string"), F.lit("")), F.lit(":"), "file"))
    )


def _land(
    spark: SparkSession,
    source_dir: str,
    checkpoint: str,
    kept: dict[Deliveries, Callable[[DataFrame], DataFrame]],
    once: bool,
    files_per_trigger: int,
) -> StreamingQuery:
    """Add to each table in ``kept`` what its function makes of the arriving files."""

    def add(batch: DataFrame, _: int) -> None:
        arrived = {key: [r[0] for r in batch.select(key).distinct().collect()] for key in {table.key for table in kept}}
        for table, rows in kept.items():
            table.add(rows(batch), arrived[table.key])

    writer = post_stream(spark, source_dir, files_per_trigger).writeStream.foreachBatch(add).option("checkpointLocation", checkpoint)
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start()
    if once:
        query.awaitTermination()
    return query


def _posts(spark: SparkSession, store: str) -> Deliveries:
    return Deliveries(spark, store, "streamed_posts", LANDED, "export_file")


def landed_of(landed: Deliveries, exports: list[int]) -> DataFrame:
    """The landed rows of ``exports``; Parquet's statistics tell which other exports' files needn't be read."""
    return landed.rows().where(F.col("batch_id").isin(exports))


def ingest_stream(
    spark: SparkSession, source_dir: str, store: str, checkpoint: str, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Land arriving exports, each post of an export once. ``once`` ends the stream when all present files are read."""
    landed, version = _posts(spark, store), ["post_id", "batch_id"]

    def new(batch: DataFrame) -> DataFrame:
        # Of copies in several files, always the same one is taken, whatever has been landed before an interruption.
        rows = batch.groupBy(*version).agg(F.min_by(F.struct(*LANDED.names), "export_file").alias("row")).select("row.*")
        exports = [r[0] for r in batch.select("batch_id").distinct().collect()]
        return rows.join(landed_of(landed, exports).select(*version), version, "left_anti")

    return _land(spark, source_dir, checkpoint, {landed: new}, once, files_per_trigger)


def ingested_posts(spark: SparkSession, store: str) -> DataFrame:
    """Every version of every post that ``ingest_stream`` has landed."""
    return _posts(spark, store).rows().drop("export_file")


def current_posts(spark: SparkSession, store: str) -> DataFrame:
    """The latest version of every post that ``ingest_stream`` has landed, in whatever order they came."""
    return latest_versions(ingested_posts(spark, store))


def _moments(spark: SparkSession, store: str) -> Deliveries:
    return Deliveries(spark, store, "streamed_moments", MOMENTS, "file")


def weights_stream(
    spark: SparkSession, source_dir: str, store: str, checkpoint: str, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Keep, for each arriving file, the moments of its segments that a fit of the weights needs."""
    moments = lambda batch: group_moments(model_rows(batch, keep=["file"]), _PART, LOG_LOG, "reach_log")
    return _land(spark, source_dir, checkpoint, {_moments(spark, store): moments}, once, files_per_trigger)


def current_weights(spark: SparkSession, store: str, min_samples: int = MIN_SAMPLES) -> DataFrame:
    """The linear weights of each segment, equal to a fit over the rows of all files that ``weights_stream`` has seen."""
    moments = merge_moments(_moments(spark, store).rows(), SEGMENT, len(LOG_LOG)).where(F.col("n") >= min_samples)
    fit = solve_moments(moments, SEGMENT, len(LOG_LOG), ["alpha_raw", "beta_raw", "gamma_raw"])
    return with_normalized(fit).select(
        *SEGMENT, "alpha_raw", "beta_raw", "gamma_raw", "intercept", "r_squared",
        "alpha_likes", "beta_comments", "gamma_shares", "n_samples",
    )


def _reaches(spark: SparkSession, store: str) -> Deliveries:
    return Deliveries(spark, store, "streamed_reaches", REACHES, "file")


def _reach_counts(spark: SparkSession, store: str) -> Deliveries:
    return Deliveries(spark, store, "streamed_reach_counts", COUNTS, "file")


def trending_stream(
    spark: SparkSession, source_dir: str, store: str, checkpoint: str, once: bool = True, files_per_trigger: int = FILES_PER_TRIGGER
) -> StreamingQuery:
    """Keep each arriving row's log reach, and how often each value occurs in the file's segments."""
    reaches = lambda batch: batch.select("post_id", "batch_id", *_PART, fx.log_target("reach").alias("reach_log"))
    counts = lambda batch: reaches(batch).groupBy(*_PART, "reach_log").agg(F.count("*").alias("n"))
    kept = {_reaches(spark, store): reaches, _reach_counts(spark, store): counts}
    return _land(spark, source_dir, checkpoint, kept, once, files_per_trigger)


def current_trending_posts(spark: SparkSession, store: str) -> DataFrame:
    """All rows that ``trending_stream`` has seen, flagged if at or above the 90th percentile of their segment.

    The percentiles are exact and come from the counts, not from the rows.
    """
    counts = _reach_counts(spark, store).rows().where("platform IS NOT NULL AND post_type IS NOT NULL AND reach_log IS NOT NULL")
    counts = counts.groupBy(*SEGMENT, "reach_log").agg(F.sum("n").alias("n"))
    thresholds = group_quantiles(counts, SEGMENT, "reach_log", {"threshold": trends.TREND_PERCENTILE / 100}, weight="n")
    flagged = trends.flag_trending(_reaches(spark, store).rows(), "reach_log", bounded_lookup(thresholds))
    return flagged.select("post_id", "batch_id", *SEGMENT, "reach_log", "is_trending")
