"""Backtests compared with fits by numpy."""

from __future__ import annotations

import collections
import math

import numpy as np
import pytest

from reachlens.plans import backtests
from reachlens.sources import tables
from tests.conftest import rows_of, sf_dir


def _usable(df, *also):
    needed = ["platform", "post_type", "likes", "comments", "shares", "reach", *also]
    rows = [r for r in df.select(*needed).collect() if all(r[c] is not None for c in needed)]
    return [r for r in rows if min(r.likes, r.comments, r.shares, r.reach) >= 0]


def _f(x):
    return math.log1p(math.log1p(x))


def _learned(r):
    return [1.0, _f(r.likes), _f(r.comments), _f(r.shares)]


def _fixed(r):
    return [1.0, _f(r.likes + r.comments + r.shares)]


def _fit(rows, features):
    """Coefficients and intercept, which alone isn't kept small when features are collinear."""
    x, y = np.array([features(r)[1:] for r in rows]), np.array([math.log1p(r.reach) for r in rows])
    b = np.linalg.pinv(x - x.mean(axis=0), rcond=1e-6) @ (y - y.mean())
    return np.append(y.mean() - x.mean(axis=0) @ b, b)


def _r2(y, p):
    y, p = np.array(y), np.array(p)
    return 1 - ((y - p) ** 2).sum() / ((y - y.mean()) ** 2).sum() if len(set(y)) > 1 else None


def _by_segment(rows):
    groups = collections.defaultdict(list)
    for r in rows:
        groups[r.platform, r.post_type].append(r)
    return groups


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_monthly_backtest_equals_separate_fits(spark, folder):
    rows = _usable(tables.raw_posts(spark, sf_dir(folder)), "post_timestamp")
    got = {r["month"]: r for r in rows_of(backtests.monthly_backtest(spark, sf_dir(folder)))}
    month = lambda r: r.post_timestamp.date().replace(day=1)
    assert set(got) == {month(r) for r in rows}
    for m, row in got.items():
        earlier, own = [r for r in rows if month(r) < m], [r for r in rows if month(r) == m]
        fits = {s: _fit(g, _learned) for s, g in _by_segment(earlier).items() if len(g) >= 10}
        scored = [r for r in own if (r.platform, r.post_type) in fits]
        y = [math.log1p(r.reach) for r in scored]
        p = [float(fits[r.platform, r.post_type] @ _learned(r)) for r in scored]
        assert (row["n_train"], row["n_test"], row["n_scored"]) == (len(earlier), len(own), len(scored))
        assert row["r2"] == (pytest.approx(_r2(y, p), rel=1e-6, abs=1e-6) if scored and _r2(y, p) is not None else None)
        assert row["mae"] == (pytest.approx(np.abs(np.subtract(y, p)).mean(), rel=1e-6) if scored else None)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fixed_weight_benchmark_equals_separate_fits(spark, folder):
    train = _by_segment(_usable(tables.raw_posts(spark, sf_dir(folder))))
    test = _by_segment(_usable(tables.new_posts(spark, sf_dir(folder))))
    got = {(r["platform"], r["post_type"]): r for r in rows_of(backtests.fixed_weight_benchmark(spark, sf_dir(folder)))}
    assert set(got) == {s for s, rows in train.items() if len(rows) >= 10}
    for segment, row in got.items():
        later = test[segment]
        y = [math.log1p(r.reach) for r in later]
        assert (row["n_train"], row["n_test"]) == (len(train[segment]), len(later))
        for name, features in (("learned_r2", _learned), ("fixed_r2", _fixed)):
            fit = _fit(train[segment], features)
            want = _r2(y, [float(fit @ features(r)) for r in later])
            assert row[name] == (None if want is None else pytest.approx(want, rel=1e-6, abs=1e-6))
        if row["fixed_r2"] is None:
            assert row["better"] is None
        else:
            assert row["better"] == ("learned" if row["learned_r2"] > row["fixed_r2"] else "fixed")
