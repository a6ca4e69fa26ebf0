from __future__ import annotations

import numpy as np
import pytest

from reachlens.operators.least_squares import group_ols
from reachlens.plans import reference_sql, weights
from tests.conftest import assert_rows_match, duck, rows_of, sf_dir


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_engagement_weights_matches_reference_sql(spark, sf):
    got = rows_of(weights.engagement_weights(spark, sf_dir(sf)))
    want = duck(reference_sql("engagement_weights"), sf_dir(sf))
    assert_rows_match(got, want, tol=1e-6)


def test_engagement_weights_on_odd_rows(spark):
    got = rows_of(weights.engagement_weights(spark, sf_dir("odd")))
    assert got, "odd tables still have eligible segments"
    for r in got:
        s = r["alpha_likes"] + r["beta_comments"] + r["gamma_shares"]
        assert abs(s - 1) < 1e-9 or s == 0
        assert r["n_samples"] >= 10


def test_ols_recovers_exact_coefficients(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(50, 3))
    y = 1 + 2 * x[:, 0] + 3 * x[:, 1] - x[:, 2]
    df = spark.createDataFrame([("a", *map(float, r), float(t)) for r, t in zip(x, y)], "g string, x0 double, x1 double, x2 double, y double")
    (row,) = group_ols(df, ["g"], ["x0", "x1", "x2"], "y", ["b0", "b1", "b2"]).collect()
    assert row.b0 == pytest.approx(2) and row.b1 == pytest.approx(3) and row.b2 == pytest.approx(-1)
    assert row.intercept == pytest.approx(1) and row.r_squared == pytest.approx(1)


def test_ols_minimum_norm_when_collinear(spark):
    rng = np.random.default_rng(3)
    x0 = rng.normal(size=40)
    x2 = rng.normal(size=40)
    y = 2 * x0 + x2
    df = spark.createDataFrame([("a", float(a), float(a), float(c), float(t)) for a, c, t in zip(x0, x2, y)], "g string, x0 double, x1 double, x2 double, y double")
    (row,) = group_ols(df, ["g"], ["x0", "x1", "x2"], "y", ["b0", "b1", "b2"]).collect()
    assert (row.b0, row.b1, row.b2) == pytest.approx((1, 1, 1), abs=1e-8)


def test_ols_matches_numpy_lstsq(spark):
    rng = np.random.default_rng(11)
    x = rng.uniform(1, 2, size=(200, 3))
    y = x @ np.array([0.5, -1.5, 2.0]) + rng.normal(scale=0.1, size=200) + 3
    df = spark.createDataFrame([("a", *map(float, r), float(t)) for r, t in zip(x, y)], "g string, x0 double, x1 double, x2 double, y double")
    (row,) = group_ols(df, ["g"], ["x0", "x1", "x2"], "y", ["b0", "b1", "b2"]).collect()
    design = np.column_stack([np.ones(200), x])
    coef, *_ = np.linalg.lstsq(design, y, rcond=None)
    assert (row.intercept, row.b0, row.b1, row.b2) == pytest.approx(tuple(coef), rel=1e-8)
    resid = y - design @ coef
    r2 = 1 - resid @ resid / ((y - y.mean()) @ (y - y.mean()))
    assert row.r_squared == pytest.approx(r2, rel=1e-8)
