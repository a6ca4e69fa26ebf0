"""Expected values of grades, indicator columns and trend explanations, worked out apart from the library."""

from __future__ import annotations

import numpy as np
import pytest

from reachlens.operators import validation
from reachlens.plans import features
from reachlens.plans import validation as validation_jobs
from reachlens.sources import tables
from tests.conftest import sf_dir


def test_grades_follow_r2_and_accuracy(spark):
    graded = validation_jobs.validation_grades(spark, sf_dir("sf0.01")).first()
    scored = validation_jobs.held_out_scores(spark, sf_dir("sf0.01")).select("actual", "predicted").toPandas()
    y, p = scored.actual.to_numpy(), scored.predicted.to_numpy()
    inside = np.quantile(y, 0.01) <= p.mean() <= np.quantile(y, 0.99)
    aligned = p if inside else p + y.mean() - p.mean()
    assert graded.n == len(y)
    assert graded.r2 == pytest.approx(1 - ((aligned - y) ** 2).sum() / ((y - y.mean()) ** 2).sum())
    assert graded.pearson_r == pytest.approx(np.corrcoef(p, y)[0, 1])


def test_correlation_and_scale_decide_the_note(spark):
    rows = [(-1.0, 0.5, 50.0), (0.2, 0.05, 50.0), (-1.0, 0.2, 50.0), (0.9, 0.95, 99.0)]
    notes = validation.grades(spark.createDataFrame(rows, "r2 double, pearson_r double, accuracy_percentage double")).collect()
    assert [r.note for r in notes] == ["scale shift", "low correlation", None, None]
    assert notes[0].r2_grade == "Poor" and notes[0].overall_grade == "Needs Improvement"
    assert notes[3].r2_grade == notes[3].trend_grade == notes[3].overall_grade != "Poor"


def test_each_post_has_one_indicator_for_each_source(spark):
    posts = {(r.post_id, r.batch_id): r for r in tables.raw_posts(spark, sf_dir("odd")).collect()}
    encoded = features.one_hot_encode(spark, sf_dir("odd")).collect()
    assert len(encoded) == tables.raw_posts(spark, sf_dir("odd")).count()
    for row in encoded:
        marks = {c for c, v in row.asDict().items() if v == 1 and c.startswith(("platform_", "post_type_", "sentiment_"))}
        assert len(marks) == 3
        post = posts[row.post_id, row.batch_id]
        for source in ("platform", "post_type", "sentiment"):
            value = "None" if post[source] is None else post[source]
            (mark,) = (c for c in marks if c.startswith(f"{source}_"))
            assert row[source] == value and (not value.isalpha() or mark.startswith(f"{source}_{value}"))
