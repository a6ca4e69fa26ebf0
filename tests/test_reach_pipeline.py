from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from reachlens.operators.prepare import Preparation
from reachlens.plans import reach_pipeline
from reachlens.schema import LOG_LOG
from reachlens.sources import tables
from tests.conftest import sf_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_loaded_pipeline_predicts_like_the_fitted_one(spark, folder):
    raw, new = tables.raw_posts(spark, sf_dir(folder)), tables.new_posts(spark, sf_dir(folder))
    model = reach_pipeline.fit_reach_pipeline(raw)
    path = tables.fresh_dir(spark, "test-pipeline")
    model.save(path)
    before, after = (reach_pipeline.predicted_reach(m, new) for m in (model, PipelineModel.load(path)))
    assert before.count() == new.count() and before.where("predicted IS NOT NULL").count() > 0
    assert before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()


def test_predictions_equal_a_separate_least_squares_fit(spark):
    raw, new = tables.raw_posts(spark, sf_dir("sf0.01")), tables.new_posts(spark, sf_dir("sf0.01"))
    prep = Preparation.fit(raw)
    columns = [*LOG_LOG, *prep.one_hot_names()]
    train = prep.transform(raw).select(*columns, "reach_log").dropna().toPandas().to_numpy(float)
    coefficients = np.linalg.lstsq(np.c_[np.ones(len(train)), train[:, :-1]], train[:, -1], rcond=None)[0]
    test = prep.transform(new, keep=["post_id", "batch_id"]).select("post_id", "batch_id", *columns).dropna().toPandas()
    # Indicators of each category add up to 1, so least squares settles a prediction only where all values are known.
    test = test[test[prep.one_hot_names()].sum(axis=1) == len(prep.vocab)]
    assert len(test) > 1000
    want = np.c_[np.ones(len(test)), test[columns].to_numpy(float)] @ coefficients
    model = reach_pipeline.fit_reach_pipeline(raw)
    got = {(r.post_id, r.batch_id): r.predicted for r in reach_pipeline.predicted_reach(model, new).collect()}
    assert [got[k] for k in zip(test.post_id, test.batch_id)] == pytest.approx(want.tolist(), abs=1e-3)
