from __future__ import annotations

import pytest

from reachlens.plans import current_posts
from reachlens.schema import POSTS
from reachlens.sources import named_tables, tables
from tests.conftest import sf_dir


@pytest.mark.parametrize(
    "given,clean",
    [("  linkedIN \n", "LinkedIn"), ("Link edIn", "Link edIn"), (" \t", None), ("", None), (None, None),
     ("LinKedIn", "LinKedIn"), (" carousel ", "carousel")],
)
def test_canonical_spelling(spark, given, clean):
    df = spark.createDataFrame([(given,)], "name string")
    assert df.select(current_posts.canonical("name", current_posts.PLATFORMS)).first()[0] == clean


def test_clean_and_quarantined_posts_hold_every_post_once(spark):
    store = named_tables.new_store("test")
    both = current_posts.clean_current_posts(spark, sf_dir("odd"), store)
    clean, others = (named_tables.read_table(spark, store, name) for name in ("clean_posts", "quarantined_posts"))
    assert both.count() == both.select("post_id").distinct().count() == clean.count() + others.count()
    assert clean.where("problem IS NOT NULL").isEmpty() and others.where("problem IS NULL").isEmpty()
    again = current_posts.clean_posts(both)
    assert again.exceptAll(both).isEmpty()


def test_no_posts_give_no_groups(spark):
    folder = tables.fresh_dir(spark, "no-posts")
    spark.createDataFrame([], POSTS).write.parquet(tables.table_path(folder, "raw_posts"))
    assert current_posts.campaign_creator_performance(spark, folder).isEmpty()
