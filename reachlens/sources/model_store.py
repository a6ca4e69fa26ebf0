"""Saving and loading trained weights, segment forests and other fitted models.

The weights are a named table. Its property ``folder`` leads to what belongs to
the same save: a headed CSV copy and the forests. The table is published last,
so an interrupted save is invisible, and a later save of a linear run leads to
a folder without forests, leaving none of an earlier save in use.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.operators import trees
from reachlens.schema import SEGMENT, WEIGHTS
from reachlens.sources import named_tables
from reachlens.sources.tables import fresh_dir

RESULTS = "training_results"
#: Keep outer white space, and tell empty text from null, so that a CSV copy reads back unchanged.
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
    "emptyValue": "",
    "quoteAll": True,
}


@dataclass
class SavedRun:
    """A run's weights, and its forests by segment if it has any."""

    weights: DataFrame
    forests: dict = field(default_factory=dict)


def run_name(run_id: int | None) -> str:
    """The name under which a numbered run is kept."""
    return f"run_{run_id}"


def save_run(
    spark: SparkSession, weights: DataFrame, store: str = named_tables.STORE, name: str = RESULTS, forests: dict | None = None
) -> str:
    """Keep a weights table, a headed CSV copy and the run's forests; returns the folder of the last two."""
    folder = fresh_dir(spark, "runs")
    w = weights.select(*[F.col(f.name).cast(f.dataType) for f in WEIGHTS.fields])
    w.write.options(**CSV_OPTIONS).csv(os.path.join(folder, "weights_csv"))
    if forests:
        trees.save_forests(spark, forests, SEGMENT, os.path.join(folder, "forests"))
    named_tables.write_table(spark, w, store, name, folder=folder, forests=str(len(forests or {})))
    return folder


def load_forests(spark: SparkSession, store: str, name: str) -> dict:
    """The forests of a saved run by segment; none if the run has none or one of them can't be read."""
    if named_tables.table_property(spark, store, name, "forests") in (None, "0"):
        return {}
    try:
        return trees.load_forests(spark, SEGMENT, os.path.join(named_tables.table_property(spark, store, name, "folder"), "forests"))
    except Exception:  # whatever is wrong with them, the weights can still be used
        return {}


def load_run(
    spark: SparkSession, store: str = named_tables.STORE, name: str = RESULTS, from_csv: bool = False, with_forests: bool = False
) -> SavedRun:
    """Weights of the newest save; forests only on request, and weights only if they are unreadable."""
    weights = named_tables.read_table(spark, store, name)
    if from_csv:
        folder = named_tables.table_property(spark, store, name, "folder")
        weights = spark.read.schema(WEIGHTS).options(**CSV_OPTIONS).csv(os.path.join(folder, "weights_csv"))
    return SavedRun(weights, load_forests(spark, store, name) if with_forests else {})


def save_model(spark: SparkSession, model: trees.Forest, about: DataFrame, store: str, name: str) -> None:
    """Keep a single forest, and ``about``, which describes it, as table ``name``."""
    folder = fresh_dir(spark, "models")
    trees.save_forests(spark, {(name,): model}, ["forest"], folder)
    named_tables.write_table(spark, about, store, name, folder=folder)


def load_model(spark: SparkSession, store: str, name: str) -> trees.Forest:
    """The forest of the newest save as ``name``."""
    folder = named_tables.table_property(spark, store, name, "folder")
    if folder is None:
        raise FileNotFoundError(f"no model named {name} in store {store}")
    return trees.load_forests(spark, ["forest"], folder)[name,]
