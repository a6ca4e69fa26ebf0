from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from reachlens.plans import store
from reachlens.schema import LOG_LOG
from reachlens.sources import named_tables, tables
from tests.conftest import rows_of, sf_dir


@pytest.fixture(scope="module")
def trained(spark):
    kept = named_tables.new_store("test")
    return kept, rows_of(store.train_and_validate(spark, sf_dir("odd"), kept))[0]


def test_validation_of_stored_weights_equals_a_plain_computation(spark, trained):
    kept, row = trained
    train, test, weights = (
        rows_of(named_tables.read_table(spark, kept, name))
        for name in ("train_data_processed", "test_data_processed", "training_results")
    )
    low, high = ([f(r[c] for r in train if r[c] is not None) for c in LOG_LOG] for f in (min, max))
    fits = {(w["platform"], w["post_type"]): w for w in weights}
    actual, predicted, unmatched, clipped = [], [], 0, 0
    for r in test:
        x = [r[c] for c in LOG_LOG]
        clipped += sum(v is not None and not a <= v <= b for v, a, b in zip(x, low, high))
        if None in x or r["reach_log"] is None:
            continue
        fit = fits.get((r["platform"], r["post_type"]))
        unmatched += fit is None
        x = np.clip(x, low, high)
        predicted.append(fit["intercept"] + x @ [fit["alpha_raw"], fit["beta_raw"], fit["gamma_raw"]] if fit else 0.0)
        actual.append(r["reach_log"])
    y, p = np.array(actual), np.array(predicted)
    inside = np.quantile(y, 0.01) <= p.mean() <= np.quantile(y, 0.99)
    shift = 0.0 if inside else y.mean() - p.mean()
    assert (row["n_segments"], row["n_test"], row["n_unmatched"], row["n_clipped"]) == (len(fits), len(y), unmatched, clipped)
    assert row["shift"] == pytest.approx(shift)
    assert row["mae"] == pytest.approx(np.abs(p + shift - y).mean())
    assert row["r2"] == pytest.approx(1 - ((p + shift - y) ** 2).sum() / ((y - y.mean()) ** 2).sum())


def test_sql_sees_just_the_stored_tables(spark, trained):
    kept, _ = trained
    names = {"train_data_processed", "test_data_processed", "training_results"}
    assert {r["table_name"] for r in rows_of(store.stored_tables(spark, kept))} == names
    segments = rows_of(store.query_store(spark, kept, store.SEGMENT_REACH))
    assert sum(r["n_posts"] for r in segments) == tables.new_posts(spark, sf_dir("odd")).count()
    with pytest.raises(AnalysisException):
        store.query_store(spark, kept, "SELECT * FROM raw_posts")
