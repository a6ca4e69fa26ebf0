from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from reachlens.operators.merge import latest_versions
from reachlens.plans import forecasts, weight_differences
from reachlens.plans.current_posts import clean_posts
from reachlens.plans.tables import delivered_posts
from reachlens.schema import LOG_LOG, SEGMENT
from reachlens.sources import tables
from tests.conftest import sf_dir


def test_forecasts_are_no_worse_than_segment_means(spark):
    raw, new = tables.raw_posts(spark, sf_dir()), tables.new_posts(spark, sf_dir())
    got = forecasts.forecast_new_posts(spark, sf_dir())
    assert got.count() == new.count() and got.where("forecast IS NULL OR isnan(forecast)").isEmpty()
    actual = new.where("reach >= 0").select("post_id", "batch_id", *SEGMENT, F.log1p("reach").alias("actual")).distinct()
    known = raw.where("reach >= 0").withColumn("y", F.log1p("reach"))
    means, overall = known.groupBy(*SEGMENT).agg(F.avg("y").alias("mean")), known.agg(F.avg("y")).first()[0]
    both = actual.join(got.distinct(), ["post_id", "batch_id"]).join(means, SEGMENT, "left")
    own, baseline = both.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))),
        F.avg(F.abs(F.coalesce("mean", F.lit(overall)) - F.col("actual"))),
    ).first()
    assert own <= 1.02 * baseline


def test_posts_without_any_known_value_get_a_forecast(spark):
    model = forecasts.fit_forecast(tables.raw_posts(spark, sf_dir("odd")))
    new = tables.new_posts(spark, sf_dir("odd")).select(*forecasts.KNOWN)
    unknown = new.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in new.schema])
    assert model.transform(new.union(unknown)).where("prediction IS NULL OR isnan(prediction)").isEmpty()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_weight_differences_equal_separate_fits(spark, folder):
    posts = clean_posts(latest_versions(delivered_posts(spark, sf_dir(folder)))).where("problem IS NULL")
    rows = posts.dropna(subset=[*SEGMENT, "likes", "comments", "shares", "reach"]).toPandas()
    fits = {}
    for segment, own in rows.groupby(SEGMENT):
        if len(own) < 10:
            continue
        x = np.c_[np.log1p(np.log1p(own[["likes", "comments", "shares"]].to_numpy(float))), np.ones(len(own))]
        y = np.log1p(own["reach"].to_numpy(float))
        if np.linalg.matrix_rank(x) < 4:
            fits[segment] = None
            continue
        b = np.linalg.lstsq(x, y, rcond=None)[0]
        variance = ((y - x @ b) ** 2).sum() / (len(own) - 4)
        fits[segment] = b[:3], np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))[:3]
    pairs = [(a, b) for a in fits for b in fits if a[0] == b[0] and a[1] < b[1]]
    got = {(r.platform, r.post_type_a, r.post_type_b, r.interaction): r for r in
           weight_differences.post_type_weight_differences(spark, sf_dir(folder)).collect()}
    assert len(got) == len(LOG_LOG) * len(pairs)
    for a, b in pairs:
        for i, name in enumerate(["likes", "comments", "shares"]):
            r = got[a[0], a[1], b[1], name]
            values = (r.weight_a, r.weight_b, r.difference, r.std_error)
            if fits[a] is None or fits[b] is None:
                assert (*values, r.differs) == (None,) * 5
                continue
            (wa, ea), (wb, eb) = fits[a], fits[b]
            error = np.hypot(ea[i], eb[i])
            assert values == pytest.approx((wa[i], wb[i], wa[i] - wb[i], error), rel=1e-6, abs=1e-8)
            assert r.differs == (abs(wa[i] - wb[i]) > 1.96 * error)
