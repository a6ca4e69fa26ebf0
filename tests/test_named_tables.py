from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from reachlens.sources import named_tables, tables
from reachlens.sources.named_tables import Deliveries


def _values(df):
    return sorted(r.x for r in df.collect())


def test_a_failed_write_leaves_the_earlier_rows(spark):
    store = named_tables.new_store("test")
    assert named_tables.table_names(spark, store) == []
    with pytest.raises(FileNotFoundError):
        named_tables.read_table(spark, store, "t")
    named_tables.write_table(spark, spark.range(3).toDF("x"), store, "t", folder="/some where/else")
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stop")).cast("long")).alias("x"))
    with pytest.raises(Exception, match="stop"):
        named_tables.write_table(spark, broken, store, "t")
    assert _values(named_tables.read_table(spark, store, "t")) == [0, 1, 2]
    assert named_tables.table_property(spark, store, "t", "folder") == "/some where/else"
    before = named_tables.read_table(spark, store, "t")
    assert _values(named_tables.write_table(spark, before.select((F.col("x") + 10).alias("x")), store, "t")) == [10, 11, 12]
    assert named_tables.table_names(spark, store) == ["t"] and named_tables.table_property(spark, store, "t", "folder") is None


def test_deliveries_are_landed_once(spark):
    store = named_tables.new_store("test")
    schema = spark.createDataFrame([], "x long, batch_id long").schema
    frame = lambda *rows: spark.createDataFrame(rows, schema)
    landed = Deliveries(spark, store, "t", schema)
    landed.add(frame((1, 1), (1, 1), (2, 2)))
    landed.add(frame((7, 1), (3, 3)))
    landed.add(frame((7, 1)))
    again = Deliveries(spark, store, "t", schema)
    assert _values(again.rows()) == [1, 1, 2, 3] and again.landed() == {1, 2, 3} and again.landed([1, 9]) == {1}
    assert named_tables.table_names(spark, store) == []


def test_prepared_tables_share_the_training_fit(spark):
    from reachlens.plans import features
    from tests.conftest import sf_dir

    out = features.prepare_tables(spark, sf_dir("odd"), named_tables.new_store("test"))
    train, test = out["train_data_processed"], out["test_data_processed"]
    assert train.columns == test.columns
    assert train.count() == tables.raw_posts(spark, sf_dir("odd")).count()
    assert test.count() == tables.new_posts(spark, sf_dir("odd")).count()
    unseen = test.where("post_type = 'Carousel'")
    one_hot = [c for c in test.columns if c.startswith("post_type_")]
    assert unseen.count() > 0
    assert all(r[c] == 0 for r in unseen.select(*one_hot).collect() for c in one_hot)
