"""The physical plans of the per-post jobs keep their scale properties."""

from __future__ import annotations

import contextlib
import io

import pytest

from reachlens.plans import validation
from tests.conftest import sf_dir


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "job", [validation.score_new_posts, validation.clip_to_train_range]
)
def test_per_post_jobs_broadcast_small_sides_and_stay_in_the_jvm(spark, job):
    plan = _plan(job(spark, sf_dir("sf0.01")))
    assert "EvalPython" not in plan and "MapInPandas" not in plan
    assert "Window" not in plan and "SortMergeJoin" not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    if "Join" in plan:
        assert "BroadcastHashJoin" in plan
