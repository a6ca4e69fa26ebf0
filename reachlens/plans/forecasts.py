"""Forecasting a post's reach before it is published."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from reachlens.functions import features as fx
from reachlens.sources import tables

#: What is known of a post before it is published.
KNOWN = ["platform", "post_type", "post_content", "post_timestamp", "campaign_id", "influencer_id"]
#: Features made of it; missing ones are left out of a post's vector.
DERIVED = {
    "segment": "to_json(array(platform, post_type))",
    "hour": "CAST(hour(post_timestamp) AS STRING)",
    "weekday": "CAST(weekday(post_timestamp) AS STRING)",
    "caption_length": "ln(1 + length(post_content))",
    "has_hashtag": "contains(post_content, '#')",
}
#: Buckets that the values of categories are hashed to, so that any number of campaigns and creators fits.
BUCKETS = 1 << 14
#: Posts of average reach that each value's effect is diluted with; rare campaigns and creators hardly count.
PRIOR_POSTS = 20


def fit_forecast(posts: DataFrame) -> PipelineModel:
    """Feature preparation and a ridge regression of log reach, fitted on published posts with a valid reach."""
    train = posts.where("reach >= 0").select(*KNOWN, fx.log_target("reach").alias("reach_log"))
    derived = ", ".join(f"{expression} AS {name}" for name, expression in DERIVED.items())
    names = ["platform", "post_type", "campaign_id", "influencer_id", *DERIVED]
    stages = [
        SQLTransformer(statement=f"SELECT *, {derived} FROM __THIS__"),
        FeatureHasher(inputCols=names, outputCol="features", numFeatures=BUCKETS),
        # Without standardization the penalty acts like that many posts without the effect.
        LinearRegression(labelCol="reach_log", regParam=PRIOR_POSTS / max(train.count(), 1), standardization=False),
    ]
    return Pipeline(stages=stages).fit(train)


def forecast_new_posts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """The expected log reach of every new post, from a model of the raw posts that is saved in ``folder`` and loaded again."""
    folder = folder or tables.fresh_dir(spark, "forecast")
    fit_forecast(tables.raw_posts(spark, tables_dir)).save(folder)
    posts = tables.new_posts(spark, tables_dir).select("post_id", "batch_id", *KNOWN)
    return PipelineModel.load(folder).transform(posts).select("post_id", "batch_id", fx.col("prediction").alias("forecast"))
