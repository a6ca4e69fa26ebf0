"""One saved Spark ML pipeline from raw posts to predicted reach."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators.pipeline_stages import PostPreparation
from reachlens.schema import LOG_LOG
from reachlens.sources import tables


def fit_reach_pipeline(posts: DataFrame, penalty: float = 1e-6) -> PipelineModel:
    """Preparation, features and a linear model of log reach, fitted on raw posts.

    The features are the log-log interactions and one indicator for each platform,
    post type and sentiment. The small ``penalty`` settles which of the
    indicators, which add up to 1, gets which weight. Posts with a negative count
    take part in the preparation but not in the linear fit.
    """
    preparation = PostPreparation().fit(posts)
    features = [*LOG_LOG, *preparation.preparation.one_hot_names()]
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    prepared = preparation.transform(posts).dropna(subset=[*LOG_LOG, "reach_log"])
    regression = LinearRegression(labelCol="reach_log", regParam=penalty, solver="normal")
    return PipelineModel([preparation, assembler, regression.fit(assembler.transform(prepared))])


def predicted_reach(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """``post_id, batch_id, predicted`` (log reach) for every raw post; null where a count is negative."""
    return model.transform(posts).select("post_id", "batch_id", F.when(~F.isnan("prediction"), F.col("prediction")).alias("predicted"))


def predict_with_saved_pipeline(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Fit the pipeline on the raw posts, save it in ``folder``, load it and predict the new posts."""
    folder = folder or tables.fresh_dir(spark, "reach_pipeline")
    fit_reach_pipeline(tables.raw_posts(spark, tables_dir)).save(folder)
    return predicted_reach(PipelineModel.load(folder), tables.new_posts(spark, tables_dir))
