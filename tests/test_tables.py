from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachlens.operators.merge import merge_batch
from reachlens.plans import tables as table_jobs
from reachlens.sources import named_tables, tables
from tests import synthetic
from tests.conftest import sf_dir


def test_synthetic_posts_obey_ranges_and_formula(spark):
    df = synthetic.generate_posts(spark, 30_000, 42).toPandas()
    assert len(df) == 30_000 and list(df.post_id) == list(range(30_000))
    assert not df.isna().any().any()
    assert df.likes.between(10, 4999).all() and df.comments.between(5, 1199).all()
    assert df.shares.between(1, 799).all() and df.audience_age.between(18, 64).all()
    for col, values in (("platform", synthetic.PLATFORMS), ("post_type", synthetic.POST_TYPES), ("sentiment", synthetic.SENTIMENTS)):
        shares = df[col].value_counts(normalize=True)
        assert set(shares.index) == set(values)
        assert (abs(shares - 1 / len(values)) < 0.02).all()
    eff = np.array([synthetic.PLATFORM_EFFECTS[p] for p in df.platform])
    base = eff[:, 0] * df.likes + eff[:, 1] * df.comments + eff[:, 2] * df.shares
    mult = df.post_type.map(synthetic.TYPE_MULTIPLIERS)
    resid = (df.reach - base * mult)[df.reach > 100]
    assert abs(resid.mean() - 500) / 500 < 0.02 and abs(resid.std() - 200) / 200 < 0.02
    assert (df.reach >= 100).all()
    assert (df.impressions >= np.floor(1.2 * df.reach)).all() and (df.impressions < 2.5 * df.reach).all()
    days = (df.post_timestamp - np.datetime64("2025-01-01")).dt.days
    assert days.between(0, 364).all()


def test_synthetic_posts_do_not_depend_on_partitioning(spark):
    a = synthetic.generate_posts(spark, 5000, 7, partitions=3)
    b = synthetic.generate_posts(spark, 5000, 7, partitions=11)
    assert a.exceptAll(b).count() == 0


def test_merge_batches_in_any_order_equals_all_at_once(spark):
    folder = sf_dir("odd")
    both = tables.raw_posts(spark, folder).unionByName(tables.new_posts(spark, folder))
    once = table_jobs.merge_latest_posts(spark, folder)
    ids = [r[0] for r in both.select("batch_id").distinct().orderBy(F.desc("batch_id")).collect()]
    current = None
    for b in ids + ids[:2]:
        current = merge_batch(current, both.where(F.col("batch_id") == b)).cache()
    assert current.count() == once.count() == both.select("post_id").distinct().count()
    assert current.exceptAll(once).count() == 0


def test_query_sql_missing_table_fails(spark):
    with pytest.raises(Exception):
        table_jobs.run_sql(spark, "SELECT * FROM no_such_table", sf_dir("sf0.001"), ("raw_posts",)).collect()


def test_merging_again_changes_nothing(spark):
    store, folder = named_tables.new_store("test"), sf_dir("odd")
    first = table_jobs.merge_into_current(spark, tables.new_posts(spark, folder), store)
    assert first.count() == tables.new_posts(spark, folder).select("post_id").distinct().count()
    both = table_jobs.merge_latest_posts(spark, folder, store)
    again = table_jobs.merge_latest_posts(spark, folder, store)
    assert both.count() == again.count() and both.exceptAll(again).isEmpty()
