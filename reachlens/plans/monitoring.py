"""How well saved runs predict the posts that are published while they are in force."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators import runs, scoring
from reachlens.operators.lookup import bounded_lookup
from reachlens.operators.merge import latest_versions
from reachlens.plans.backtests import out_of_sample_r2
from reachlens.plans.tables import delivered_posts
from reachlens.schema import INTERACTIONS, SEGMENT
from reachlens.sources import tables


def run_in_force(posts: DataFrame, saved_runs: DataFrame, time: str = "post_timestamp") -> DataFrame:
    """``posts`` with ``run_id``, the newest of ``saved_runs`` at the post's time; posts before the first run are left out.

    Runs are looked up by day: those trained on the post's day, and the newest
    of all days before. The join is on equal days, never on ranges.
    """
    day = F.to_date(time)
    trained = saved_runs.select(F.to_date("trained_at").alias("day"), F.struct("trained_at", "run_id").alias("run"))
    by_day = trained.unionByName(posts.select(day.alias("day")).dropna().distinct(), allowMissingColumns=True)
    by_day = by_day.groupBy("day").agg(F.array_sort(F.collect_list("run")).alias("runs"))
    # One row for each day that has posts or runs.
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    by_day = bounded_lookup(by_day.withColumn("carried", F.max(F.try_element_at("runs", F.lit(-1))).over(before)))
    joined = posts.withColumn("day", day).join(by_day, "day")
    of_day = F.filter("runs", lambda r: r["trained_at"] <= F.col(time))
    newest = F.coalesce(F.try_element_at(of_day, F.lit(-1)), F.col("carried"))
    return joined.withColumn("run_id", newest["run_id"]).where(F.col("run_id").isNotNull()).drop("day", "runs", "carried")


def saved_run_monitoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved linear run: the posts published while it was the newest, and the error of its predictions for them.

    Posts are taken in their latest version. Only posts with known, valid counts
    in a segment that the run holds once are scored.
    """
    weights = tables.model_weights(spark, tables_dir).where("model_type = 'linear'")
    saved_runs = weights.groupBy("run_id").agg(F.max("trained_at").alias("trained_at"))
    columns = ["post_id", *SEGMENT, *INTERACTIONS, "reach", "post_timestamp", "loaded_at", "batch_id"]
    posts = tables.saved(latest_versions(delivered_posts(spark, tables_dir).select(*columns)), "monitored_posts")

    keys = ["run_id", *SEGMENT]
    lookup = bounded_lookup(runs.unique_segments(runs.scoring_lookup(weights, keys)).drop("model_type"))
    scored = scoring.with_log_features(run_in_force(posts, saved_runs)).join(lookup, keys, "left")
    scored = scored.withColumn("actual", F.when(F.col("reach") >= 0, fx.log_target("reach")))
    scored = scored.withColumn("predicted", F.when(F.col("actual").isNotNull(), scoring.linear_score()))
    error = F.col("predicted") - F.col("actual")
    measured = scored.groupBy("run_id").agg(
        F.count("*").alias("n_posts"),
        F.count("predicted").alias("n_scored"),
        out_of_sample_r2(F.col("predicted"), "actual").alias("r2"),
        F.avg(F.abs(error)).alias("mae"),
        F.avg(error).alias("bias"),
    )
    return saved_runs.join(measured, "run_id", "left").select(
        "run_id",
        "trained_at",
        *[F.coalesce(n, F.lit(0)).alias(n) for n in ("n_posts", "n_scored")],
        "r2",
        "mae",
        "bias",
    )
