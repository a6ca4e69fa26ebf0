"""Cases in which rows, names or values could be lost or changed."""

from __future__ import annotations

import os
import time

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from reachlens.operators import correlation, forests, prepare
from reachlens.plans import correlation as correlation_jobs
from reachlens.plans import runs, splits
from reachlens.schema import WEIGHTS
from reachlens.sources import model_store, named_tables, tables
from reachlens.streaming import jobs
from tests.conftest import sf_dir


def test_a_late_file_lands_after_a_restart(spark):
    root, store = tables.fresh_dir(spark, "late-file").removeprefix("file:"), named_tables.new_store("test")
    source, checkpoint = os.path.join(root, "source"), os.path.join(root, "checkpoint")
    posts = tables.raw_posts(spark, sf_dir("sf0.001")).limit(60).cache()
    posts.limit(30).coalesce(1).write.parquet(source)
    jobs.ingest_stream(spark, source, store, checkpoint)
    before = set(os.listdir(source))
    posts.coalesce(1).write.mode("append").parquet(source)
    month_ago = time.time() - 30 * 86400
    for name in set(os.listdir(source)) - before:
        os.utime(os.path.join(source, name), (month_ago, month_ago))
    jobs.ingest_stream(spark, source, store, checkpoint)
    assert jobs.ingested_posts(spark, store).exceptAll(posts).count() == 0
    assert jobs.ingested_posts(spark, store).distinct().count() == posts.distinct().count()


def test_a_constant_column_has_no_correlation(spark):
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"
    df = spark.createDataFrame([(1, 5, 2.0), (2, 5, 4.0), (3, 5, None), (None, 5, 9.0)], "a int, b int, c double")
    got = {(r.col_a, r.col_b): r for r in correlation.pair_correlations(df, [("a", "b"), ("a", "c"), ("b", "c")]).collect()}
    assert got["a", "b"].r is None and got["a", "b"].strength is None and got["a", "b"].direction is None
    assert got["b", "c"].r is None and got["a", "c"].r == pytest.approx(1.0) and got["a", "c"].n_pairs == 2


def test_two_columns_correlate_per_source(spark):
    folder = sf_dir("odd")
    got = {r.data_source: r for r in correlation_jobs.correlate_columns(spark, folder, "likes", "shares").collect()}
    for name, scan in (("train", tables.raw_posts), ("test", tables.new_posts)):
        posts = scan(spark, folder).select("likes", "shares").toPandas().astype(float)
        both = posts.dropna()
        assert got[name].r == pytest.approx(np.corrcoef(both.likes, both.shares)[0, 1])
        assert (got[name].n_pairs, got[name].col2_max) == (len(both), posts.shares.max())
        assert got[name].col1_std == pytest.approx(posts.likes.std())
    with pytest.raises(ValueError, match="caption"):
        correlation_jobs.correlate_columns(spark, folder, "likes", "caption")


def test_csv_copy_reads_back_unchanged(spark):
    segments = [(" Instagram ", ""), ("", None), ('a,"b', "x\ty"), ("c\\d", "Link")]
    rows = [(None, None, "linear", "reach_log", platform, post_type) for platform, post_type in segments]
    frame = spark.createDataFrame(rows, "run_id long, trained_at timestamp_ntz, model_type string, target_col string, platform string, post_type string")
    weights = frame.select(*[F.col(f.name) if f.name in frame.columns else F.lit(None).cast(f.dataType).alias(f.name) for f in WEIGHTS.fields])
    store = named_tables.new_store("test")
    model_store.save_run(spark, weights, store)
    table, copy = (model_store.load_run(spark, store, from_csv=c).weights for c in (False, True))
    assert table.exceptAll(copy).count() == copy.exceptAll(table).count() == 0 and copy.count() == 4


def test_indicator_names_depend_on_their_value_alone():
    few = {v: n for _, v, n in prepare.one_hot_spec({"platform": ["Instagram"]})}
    many = [*(f"level {i}" for i in range(1001)), "Instagram", "INSTAGRAM", " Instagram", "instagram"]
    names = {v: n for _, v, n in prepare.one_hot_spec({"platform": many})}
    assert names["Instagram"] == few["Instagram"] == "platform_Instagram"
    assert len({n.lower() for n in names.values()}) == len(many)


def test_every_post_gets_a_forest_score(spark):
    rows = [("A", "x", float(i), 1.0, 2.0, float(i)) for i in range(12)] + [("B", "x", 1.0, 1.0, 1.0, 1.0), ("A", "x", None, 1.0, 1.0, 1.0), ("A", None, 1.0, 1.0, 1.0, 1.0)]
    posts = spark.createDataFrame(rows, "platform string, post_type string, likes_log_log double, comments_log_log double, shares_log_log double, y double")
    features = ["likes_log_log", "comments_log_log", "shares_log_log"]
    vectors = VectorAssembler(inputCols=features, outputCol="_features").transform(posts.dropna())
    model = RandomForestRegressor(featuresCol="_features", labelCol="y", numTrees=3, seed=1).fit(vectors)
    scored = forests.score_all(posts, {("A", "x"): model}, features).collect()
    assert len(scored) == len(rows) and sum(r.score == 0.0 for r in scored) >= 3
    assert all(r.score == 0.0 for r in forests.score_all(posts, {}, features).collect())


def test_later_jobs_find_what_earlier_ones_stored(spark):
    folder, store = sf_dir("sf0.001"), named_tables.new_store("test")
    for seed in (1, 2):
        split = splits.split_train_test(spark, folder, seed=seed, store=store)
        stored = named_tables.read_table(spark, store, "train_data_raw")
        assert stored.count() == split.where("split = 'train'").count() == tables.raw_posts(spark, folder).count() * 70 // 100
    saved = [runs.save_training_results(spark, folder, store=store).count() for _ in range(2)]
    assert saved[0] == saved[1]
