from __future__ import annotations

import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachlens.operators import forests, trees
from reachlens.schema import SEGMENT

FEATURES = ["a", "b"]


def _rows(spark, segments: int, copies: int = 1):
    """Rows made up for the test: y is 5 above a = 0.5 and b hardly matters."""
    rows = spark.range(segments * 200 * copies).withColumn("id", F.col("id") % (segments * 200))
    a, b = ((F.abs(F.hash("id", F.lit(salt))) % 1000 / 1000) for salt in (1, 2))
    return rows.select(F.concat(F.lit("p"), F.col("id") % segments).alias("platform"), F.lit("x").alias("post_type"), a.alias("a"), b.alias("b")).withColumn(
        "y", F.when(F.col("a") > 0.5, 5.0).otherwise(0.0) + F.col("b") / 100
    )


def _jobs(spark, segments: int) -> int:
    group = uuid.uuid4().hex
    spark.sparkContext.setJobGroup(group, "forests")
    try:
        table, found = forests.fit_segment_forests(_rows(spark, segments), "y", FEATURES + ["a"], num_trees=5, max_depth=3)
        assert table.count() == len(found) == segments
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(group))


def test_all_segments_share_the_same_jobs(spark):
    assert _jobs(spark, 12) <= _jobs(spark, 2) + 2


def test_forests_find_the_split_and_stay_in_range(spark):
    rows = _rows(spark, 2)
    found, cells, sizes = trees.fit_forests(rows, SEGMENT, FEATURES, "y", 20, 6, 1)
    assert sizes == {("p0", "x"): 200, ("p1", "x"): 200}
    assert all(r2 > 0.95 for r2 in trees.r_squared(cells, found, SEGMENT).values())
    assert all(trees.feature_importances(f)[0] > 0.95 for f in found.values())
    scored = rows.withColumn("p", trees.prediction(found, SEGMENT, FEATURES)).toPandas()
    assert scored.p.between(0, 5.01).all()
    exact = 1 - ((scored.y - scored.p) ** 2).groupby(scored.platform).sum() / scored.groupby("platform").y.var(ddof=0) / 200
    assert [r for _, r in sorted(trees.r_squared(cells, found, SEGMENT).items())] == pytest.approx(list(exact))


def test_copies_of_rows_add_no_cells(spark):
    once, often = (trees.fit_forests(_rows(spark, 1, copies), SEGMENT, FEATURES, "y", 5, 4, 1) for copies in (1, 30))
    assert often[1].count() <= 32**2 and once[1].agg(F.sum("n")).first()[0] * 30 == often[1].agg(F.sum("n")).first()[0] == 6000
    assert trees.r_squared(often[1], often[0], SEGMENT)["p0", "x"] > 0.95


def test_constant_targets_give_no_importance_and_forests_stay_small(spark):
    found, cells, _ = trees.fit_forests(_rows(spark, 1).withColumn("y", F.lit(0.1)), SEGMENT, FEATURES, "y", 100, 10, 1)
    (forest,) = found.values()
    assert trees.feature_importances(forest).tolist() == [0, 0]
    assert forest.predict([np.array([0.2]), np.array([0.3])]) == pytest.approx([0.1])
    assert sum(a.nbytes for a in (forest.feature, forest.split, forest.value)) < 2_000_000


def test_forests_of_many_groups_stay_off_the_driver(spark, tmp_path, monkeypatch):
    rows = _rows(spark, 3)
    read = []
    one = trees.Forests.__getitem__
    monkeypatch.setattr(trees.Forests, "__getitem__", lambda self, group: read.append(group) or one(self, group))
    table, found = forests.fit_segment_forests(rows, "y", FEATURES + ["a"], num_trees=12, max_depth=4)
    trees.save_forests(spark, found, SEGMENT, str(tmp_path / "kept"))
    loaded = trees.load_forests(spark, SEGMENT, str(tmp_path / "kept"))
    fitted, kept = (forests.score_all(rows, f, FEATURES + ["a"]) for f in (found, loaded))
    assert fitted.exceptAll(kept).count() == kept.exceptAll(fitted).count() == 0
    assert table.count() == kept.where("by_forest").select(*SEGMENT).distinct().count() == 3
    assert read == []
    alone = kept.withColumn("alone", trees.prediction(loaded, SEGMENT, FEATURES + ["a"])).toPandas()
    assert alone.alone.tolist() == pytest.approx(alone.score.tolist()) and set(read) == set(found)
