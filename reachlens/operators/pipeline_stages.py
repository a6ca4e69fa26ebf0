"""Feature preparation as a stage of Spark ML pipelines."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from reachlens.operators.prepare import Preparation


class PostPreparation(Estimator, DefaultParamsReadable, DefaultParamsWritable):
    """Learns medians, the age scale and the categories' values from raw posts."""

    def _fit(self, dataset: DataFrame) -> PostPreparationModel:
        return PostPreparationModel.of(Preparation.fit(dataset))


class PostPreparationModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Adds the prepared columns to raw posts; filled columns replace the raw ones, others are kept.

    What was fitted is a parameter in JSON, so the model is saved and loaded with
    the pipeline that holds it.
    """

    fitted = Param(Params._dummy(), "fitted", "the fitted preparation in JSON", typeConverter=TypeConverters.toString)

    @classmethod
    def of(cls, preparation: Preparation) -> PostPreparationModel:
        return cls()._set(fitted=json.dumps(asdict(preparation), sort_keys=True))

    @property
    def preparation(self) -> Preparation:
        return Preparation(**json.loads(self.getOrDefault(self.fitted)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.preparation.transform(dataset, keep=["post_id", "batch_id", "post_timestamp", "loaded_at"])
