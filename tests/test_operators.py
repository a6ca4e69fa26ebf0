from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.functions.stats import pearson_p_value
from reachlens.operators import trends, validation
from reachlens.operators.prepare import column_medians
from reachlens.operators.quantiles import approx_group_quantiles, group_quantiles
from reachlens.plans import validation as validation_jobs
from tests.conftest import sf_dir


def _values_frame(spark, groups):
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals]
    return spark.createDataFrame(rows, "g string, v double")


@pytest.mark.parametrize("finish_rows", [250_000, 7, 1])
def test_group_quantiles_match_numpy(spark, finish_rows):
    rng = np.random.default_rng(5)
    groups = {
        "skewed": np.round(rng.lognormal(3, 2, size=3000), 3),
        "ties": rng.integers(0, 4, size=500),
        "one": [42.0],
        "two": [1.0, 3.0],
        "wide": rng.normal(size=1000) * 1e6,
    }
    df = _values_frame(spark, groups)
    probs = {"p01": 0.01, "p50": 0.5, "p90": 0.9, "p99": 0.99}
    got = {r["g"]: r for r in group_quantiles(df, ["g"], "v", probs, finish_rows=finish_rows, buckets=8).collect()}
    for g, vals in groups.items():
        for name, p in probs.items():
            want = float(np.percentile(np.asarray(vals, dtype=float), p * 100))
            assert got[g][name] == pytest.approx(want, rel=1e-12, abs=1e-12), (g, name)
        assert got[g]["n_values"] == len(vals)


def test_group_quantiles_skip_nulls_and_keep_null_key(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0), ("a", None), ("a", 5.0)], "g string, v double")
    got = {r["g"]: r["m"] for r in group_quantiles(df, ["g"], "v", {"m": 0.5}).collect()}
    assert got == {None: 2.0, "a": 5.0}


def test_tiny_trend_thresholds(spark):
    groups = {"a": list(range(1, 11)), "b": list(range(1, 9)) + [10, 10], "c": [7]}
    df = _values_frame(spark, groups).withColumn("platform", F.col("g")).withColumn("post_type", F.lit("x"))
    flagged = trends.trending(df, "v")
    t = {r["g"]: (r["threshold"], r["n"]) for r in flagged.groupBy("g").agg(F.max("threshold").alias("threshold"), F.sum("is_trending").alias("n")).collect()}
    assert t["a"][0] == pytest.approx(9.1) and t["a"][1] == 1
    assert t["b"] == (10.0, 2)
    assert t["c"] == (7.0, 1)


def test_zscores_tiny(spark):
    df = spark.createDataFrame(
        [("a", "x", 1.0), ("a", "x", 2.0), ("a", "x", 3.0), ("b", "x", 4.0), ("b", "x", 4.0), ("c", "x", 9.0), (None, "x", 1.0)],
        "platform string, post_type string, likes_log_log double",
    )
    got = sorted((r["platform"] or "", r["likes_zscore"]) for r in trends.segment_zscores(df, ["likes_log_log"]).collect())
    assert got == [("", 0.0), ("a", -1.0), ("a", 0.0), ("a", 1.0), ("b", 0.0), ("b", 0.0), ("c", 0.0)]


def test_medians_interpolate(spark):
    df = spark.createDataFrame([(1,), (2,), (None,), (3,), (10,)], "x long")
    assert column_medians(df, ["x"]) == {"x": 2.5}


def test_log_log_values(spark):
    df = spark.createDataFrame([(0,), (1,), (10,), (100,), (-1,), (None,)], "x long")
    got = [r[0] for r in df.select(fx.log_log("x")).collect()]
    assert got[:4] == pytest.approx([0.0, 0.526589, 1.223156, 1.725463], abs=1e-6)
    assert got[4:] == [None, None]


def test_temporal_saturday(spark):
    df = spark.createDataFrame([("2025-01-04 13:00:00",)], "t string").select(F.to_timestamp_ntz("t").alias("t"))
    (row,) = df.select(fx.hour_of_day("t"), fx.day_of_week("t"), fx.weekend_flag("t")).collect()
    assert tuple(row) == (13, 5, 1)


def _t_tail_brute_force(t, dof):
    x = np.linspace(abs(t), abs(t) + 4000, 4_000_001)
    c = math.gamma((dof + 1) / 2) / (math.sqrt(dof * math.pi) * math.gamma(dof / 2))
    dens = c * (1 + x * x / dof) ** (-(dof + 1) / 2)
    return 2 * np.trapezoid(dens, x)


@pytest.mark.parametrize("r,n", [(0.831522, 4), (0.3, 30), (-0.05, 200), (0.9, 12)])
def test_pearson_p_value_matches_integration(r, n):
    dof = n - 2
    t = r * math.sqrt(dof / (1 - r * r))
    assert pearson_p_value(r, n) == pytest.approx(_t_tail_brute_force(t, dof), rel=1e-4, abs=1e-7)


def test_regression_metrics_tiny(spark):
    df = spark.createDataFrame([(1.0, 1.0), (2.0, 3.0), (3.0, 2.0), (4.0, 5.0)], "a double, p double")
    (row,) = validation.regression_metrics(df, "p", "a").collect()
    assert row.r2 == pytest.approx(0.4) and row.mae == pytest.approx(0.75)
    assert row.rmse == pytest.approx(0.866025, abs=1e-6) and row.pearson_r == pytest.approx(0.831522, abs=1e-6)
    assert row.p_value == pytest.approx(pearson_p_value(row.pearson_r, 4))


def test_classification_all_negative(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "a int, p int")
    (row,) = validation.classification_metrics(validation.confusion_counts(df, "a", "p")).collect()
    assert (row.accuracy, row.precision, row.recall, row.f1) == (1.0, 0.0, 0.0, 0.0)


def test_calibrate_intercept_sample(spark):
    folder = sf_dir("sf0.01")
    (row,) = validation_jobs.calibrate_intercept(spark, folder).collect()
    scored = validation_jobs.held_out_scores(spark, folder).select((F.col("actual") - F.col("predicted")).alias("d"))
    lo, hi, n = scored.agg(F.min("d"), F.max("d"), F.count("*")).first()
    assert row.n_sample == min(100, n)
    assert lo <= row.shift <= hi
    assert validation_jobs.calibrate_intercept(spark, folder).first().shift == row.shift
    assert validation_jobs.calibrate_intercept(spark, folder, seed=7).first().shift != row.shift


def test_approx_target_range_is_admissible(spark):
    folder = sf_dir("sf0.01")
    (row,) = validation_jobs.approx_target_range(spark, folder).collect()
    vals = np.sort(np.array([r[0] for r in validation_jobs.tables.new_posts(spark, folder).select(fx.log_target("reach")).collect() if r[0] is not None]))
    n = len(vals)
    assert row.n_values == n
    for q, v in ((0.01, row.p01), (0.99, row.p99)):
        ranks = np.nonzero(vals == v)[0] + 1
        assert np.any(np.abs(ranks - math.ceil(q * n)) <= math.ceil(0.001 * n))


def test_approx_quantiles_rank_error(spark):
    rng = np.random.default_rng(9)
    vals = rng.normal(size=20000)
    df = _values_frame(spark, {"a": vals})
    (row,) = approx_group_quantiles(df, ["g"], "v", {"p90": 0.9}).collect()
    rank = np.searchsorted(np.sort(vals), row.p90) + 1
    assert abs(rank - math.ceil(0.9 * len(vals))) <= math.ceil(0.001 * len(vals))


def test_preparation_round_trip(spark):
    from reachlens.operators.prepare import Preparation
    from reachlens.plans.features import load_preparation, save_preparation
    from reachlens.sources import tables

    prep = Preparation.fit(tables.raw_posts(spark, sf_dir("odd")))
    folder = tables.fresh_dir(spark, "prep-test")
    save_preparation(spark, prep, folder)
    back = load_preparation(spark, folder)
    assert back == prep


def test_clip_tiny(spark):
    from reachlens.operators import scoring

    train = spark.createDataFrame([(1.0,), (3.0,), (2.0,)], "x double")
    test = spark.createDataFrame([(0.0,), (2.0,), (5.0,), (None,)], "x double")
    out = scoring.clip_to_ranges(test, scoring.training_ranges(train, ["x"]), ["x"]).collect()
    assert [r.x for r in out] == [1.0, 2.0, 3.0, None]
    assert sum(r.n_clipped for r in out) == 2


def test_normalize_and_labels(spark):
    from reachlens.operators import correlation

    df = spark.createDataFrame([(2.0, -1.0, 1.0), (0.0, 0.0, 0.0)], "a double, b double, c double")
    rows = df.select(*fx.normalized_weights("a", "b", "c")).collect()
    assert tuple(rows[0]) == (0.5, 0.25, 0.25) and tuple(rows[1]) == (0.0, 0.0, 0.0)
    r = spark.createDataFrame([(0.0,), (0.1,), (-0.5,), (0.7,), (None,)], "r double")
    got = [(x.s, x.d) for x in r.select(correlation.strength(F.col("r")).alias("s"), correlation.direction(F.col("r")).alias("d")).collect()]
    assert got == [("negligible", "negative"), ("weak", "positive"), ("strong", "negative"), ("very strong", "positive"), (None, None)]


@pytest.mark.parametrize("finish_rows", [250_000, 2])
def test_weighted_quantiles_equal_expanded_rows(spark, finish_rows):
    rng = np.random.default_rng(2)
    values = rng.integers(0, 50, size=400).astype(float)
    counts = rng.integers(1, 30, size=400)
    df = spark.createDataFrame([("a", float(v), int(c)) for v, c in zip(values, counts)], "g string, v double, c long")
    probs = {"p10": 0.1, "p90": 0.9, "p50": 0.5}
    (row,) = group_quantiles(df, ["g"], "v", probs, weight="c", finish_rows=finish_rows, buckets=4).collect()
    expanded = np.repeat(values, counts)
    assert row.n_values == len(expanded)
    for name, p in probs.items():
        assert getattr(row, name) == pytest.approx(float(np.percentile(expanded, p * 100)), rel=1e-12)
