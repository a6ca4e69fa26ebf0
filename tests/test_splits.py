from __future__ import annotations

import math

import pytest

from reachlens.operators import splits as split_ops
from reachlens.plans import splits
from reachlens.sources import tables
from tests.conftest import sf_dir


def test_split_sizes_exact_disjoint_complete(spark):
    folder = sf_dir("odd")
    out = splits.split_train_test(spark, folder, pct=70, seed=42)
    raw = tables.raw_posts(spark, folder)
    n = raw.count()
    counts = {r["split"]: r["count"] for r in out.groupBy("split").count().collect()}
    assert counts["train"] == math.floor(n * 70 / 100) and counts["test"] == n - counts["train"]
    assert out.drop("split").exceptAll(raw).count() == 0 and raw.exceptAll(out.drop("split")).count() == 0


def test_split_is_seeded(spark):
    folder = sf_dir("sf0.001")
    raw = tables.raw_posts(spark, folder)
    a = splits.split_posts(raw, 70, 42).where("split = 'train'")
    b = splits.split_posts(raw, 70, 42).where("split = 'train'")
    c = splits.split_posts(raw, 70, 7).where("split = 'train'")
    assert a.exceptAll(b).count() == 0
    assert a.exceptAll(c).count() > 0


def test_exact_cut_with_copies_and_tiny_quota(spark):
    rows = [(i % 5, f"p{i % 7}") for i in range(999)]
    df = spark.createDataFrame(rows, "k long, p string").withColumn("_key", split_ops.row_hash(1, ["k", "p"]))
    for q in (0, 1, 699, 999):
        cut = split_ops.exact_cut(df, "_key", {(): q}, [], order=["_key"])
        assert cut.count() == 999
        assert cut.where("chosen").count() == q


def test_holdout_quotas_largest_remainder():
    q = split_ops.holdout_quotas({(0,): 903, (1,): 97}, 0.2)
    assert sum(q.values()) == 200 and q[(0,)] == 181 and q[(1,)] == 19


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stratified_split_proportions(spark, folder):
    out = splits.stratified_split(spark, sf_dir(folder))
    n = out.count()
    t = math.ceil(0.2 * n)
    per = {(r["trending"], r["split"]): r["count"] for r in out.groupBy("trending", "split").count().collect()}
    tests = {c: per.get((c, "test"), 0) for c in (0, 1)}
    assert sum(tests.values()) == t
    for c in (0, 1):
        nc = tests[c] + per.get((c, "train"), 0)
        assert abs(tests[c] - t * nc / n) < 1
