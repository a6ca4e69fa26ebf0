"""Forests: one regression forest per segment and one global trend classifier.

All segments' forests are grown together, see ``trees``. Posts can also be scored
with a fitted Spark ML regressor for each segment.
"""

from __future__ import annotations

import math
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.operators import trees
from reachlens.operators.quantiles import small_lookup
from reachlens.operators.segments import MIN_SAMPLES
from reachlens.schema import LOG_LOG, SEGMENT, WEIGHTS
from reachlens.sources.tables import fresh_dir

FOREST_FEATURES = LOG_LOG + ["engagement_density"]
NUM_TREES = 100
MAX_DEPTH = 10
SEED = 42


def write_by_segment(df: DataFrame, segments: list[tuple], purpose: str) -> tuple[str, dict]:
    """Write ``df`` once below the work folder, partitioned by a small id per listed segment.

    Rows of unlisted segments get id -1. Each later per-segment read then
    touches only its own partition (partition pruning), instead of every
    per-segment job scanning the whole input.
    """
    spark = df.sparkSession
    ids = {seg: i for i, seg in enumerate(sorted(segments))}
    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in SEGMENT] + [T.StructField("segment_id", T.IntegerType())]
    )
    lookup = small_lookup(spark, [(*seg, i) for seg, i in ids.items()], schema)
    tagged = df.join(lookup, SEGMENT, "left").withColumn("segment_id", F.coalesce("segment_id", F.lit(-1)))
    path = fresh_dir(spark, purpose)
    # Few files per small segment, and several tasks for a large one.
    tagged.hint("rebalance", F.col("segment_id")).write.partitionBy("segment_id").parquet(path)
    return path, ids


def fit_segment_forests(
    rows: DataFrame,
    target: str = "engagement_rate",
    features: list[str] = FOREST_FEATURES,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
    min_samples: int = MIN_SAMPLES,
) -> tuple[DataFrame, trees.Forests]:
    """Per segment with ``min_samples`` complete rows, a regression forest of ``target``.

    Returns the 13-column weights table (raw weights = importances of the
    first three features, normalized to sum 1 or all 0; intercept 0; in-sample
    R²) and the fitted forests by segment.
    """
    complete = rows.where(F.col(target).isNotNull())
    for f in [*SEGMENT, *features]:
        complete = complete.where(F.col(f).isNotNull())
    complete = complete.select(*SEGMENT, *features, target)
    models, cells, sizes = trees.fit_forests(complete, SEGMENT, features, target, num_trees, max_depth, seed, min_samples)
    r2, importances = trees.r_squared(cells, models, SEGMENT), models.importances()

    def weights(segment):
        imp = [float(x) for x in importances[segment][:3]]
        total = sum(imp)
        norm = [x / total if total else 0.0 for x in imp]
        return (*segment, *norm, *imp, 0.0, r2[segment], sizes[segment], "rf", target)

    return rows.sparkSession.createDataFrame([weights(segment) for segment in sorted(models)], WEIGHTS), models


def has_forest(models: dict, features: list[str]) -> Column:
    """Whether a row's segment has a forest and no feature is missing."""
    segments = [F.struct(*[F.lit(v).alias(c) for c, v in zip(SEGMENT, segment)]) for segment in sorted(models)]
    known = F.coalesce(F.struct(*SEGMENT).isin(*segments) if segments else F.lit(False), F.lit(False))
    for feature in features:
        known = known & F.col(feature).isNotNull()
    return known


def score_with_forests(
    posts: DataFrame, models: dict, features: list[str] = FOREST_FEATURES, out: str = "score", parallelism: int = 8
) -> DataFrame:
    """Rows of segments with a forest and complete features, with the forest's prediction as ``out``.

    For Spark ML regressors, the rows are written once partitioned by segment, so
    each reads only its own segment's partition. The scores are written side by
    side and read back as one table, whatever the number of segments.
    """
    if not models:
        return posts.limit(0).withColumn(out, F.lit(None).cast("double"))
    if isinstance(models, trees.Forests):
        return trees.with_predictions(posts.where(has_forest(models, features)), models, features, out)
    if all(isinstance(model, trees.Forest) for model in models.values()):
        return posts.where(has_forest(models, features)).withColumn(out, trees.prediction(models, SEGMENT, features))
    spark = posts.sparkSession
    complete = posts
    for f in features:
        complete = complete.where(F.col(f).isNotNull())
    path, ids = write_by_segment(complete, list(models), "forest-scoring")
    scores = fresh_dir(spark, "forest-scores")
    assembler = VectorAssembler(inputCols=features, outputCol="_features")

    def score(segment):
        own = spark.read.parquet(path).where(F.col("segment_id") == ids[segment]).drop("segment_id")
        model = models[segment].setFeaturesCol("_features").setPredictionCol("_pred")
        scored = model.transform(assembler.transform(own)).drop("_features").withColumnRenamed("_pred", out)
        scored.write.parquet(os.path.join(scores, f"segment_id={ids[segment]}"))
        return scored.schema

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        schema = list(pool.map(score, sorted(models)))[0]
    return spark.read.schema(schema).parquet(scores).select(*schema.names)


def score_all(posts: DataFrame, models: dict, features: list[str] = FOREST_FEATURES, out: str = "score") -> DataFrame:
    """Every row with its segment's prediction, or 0.0 where there is no forest or a feature is missing.

    ``by_forest`` tells which of the two it is.
    """
    others = posts.where(~has_forest(models, features)).withColumn(out, F.lit(0.0)).withColumn("by_forest", F.lit(False))
    scored = score_with_forests(posts, models, features, out).withColumn("by_forest", F.lit(True))
    return scored.unionByName(others)


CLASSIFIER_FEATURES = LOG_LOG
#: What the classifier is called among forests.
CLASSIFIER = "trend"


def fit_trend_classifier(
    train: DataFrame,
    label: str = "trending",
    features: list[str] = CLASSIFIER_FEATURES,
    num_trees: int = NUM_TREES,
    max_depth: int = MAX_DEPTH,
    seed: int = SEED,
):
    """A balanced 100-tree classifier of ``label``: class weights n / (2 * n_class) from the training rows."""
    counts = {r[label]: r["n"] for r in train.groupBy(label).agg(F.count("*").alias("n")).collect()}
    n = sum(counts.values())
    weight = F.lit(1.0)
    for c, k in counts.items():
        weight = F.when(F.col(label) == c, F.lit(n / (len(counts) * k))).otherwise(weight)
    data = train.select(F.lit(CLASSIFIER).alias("forest"), *features, F.col(label).cast("double").alias(label), weight.alias("_w"))
    per_node = math.ceil(math.sqrt(len(features)))
    models, _, _ = trees.fit_forests(data, ["forest"], features, label, num_trees, max_depth, seed, weight="_w", per_node=per_node)
    return models[CLASSIFIER,]


def classifier_holdout_metrics(model, test: DataFrame, label: str = "trending", features: list[str] = CLASSIFIER_FEATURES) -> DataFrame:
    """One row of holdout accuracy, precision, recall, F1 (class 1 positive) and ROC AUC."""
    scored = test.withColumns({"_label": F.col(label).cast("double"), "forest": F.lit(CLASSIFIER)})
    pred = scored.select("_label", trees.prediction({(CLASSIFIER,): model}, ["forest"], features).alias("_p1"))
    pred = pred.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        classes = pred.select("_label").distinct().count()
        auc = 0.0
        if classes == 2:
            auc = BinaryClassificationEvaluator(
                rawPredictionCol="_p1", labelCol="_label", metricName="areaUnderROC", numBins=0
            ).evaluate(pred)
        a, p = F.col("_label") == 1.0, F.col("_p1") > 0.5
        m = pred.agg(
            F.count_if(a & p).alias("tp"), F.count_if(~a & p).alias("fp"),
            F.count_if(a & ~p).alias("fn"), F.count_if(~a & ~p).alias("tn"),
        ).first()
    finally:
        pred.unpersist()
    tp, fp, fn, tn = m["tp"], m["fp"], m["fn"], m["tn"]
    precision = tp / (tp + fp) if tp + fp else 0.0
    recall = tp / (tp + fn) if tp + fn else 0.0
    f1 = 2 * precision * recall / (precision + recall) if precision + recall else 0.0
    total = tp + fp + fn + tn
    row = ((tp + tn) / total if total else 0.0, precision, recall, f1, float(auc))
    schema = T.StructType([T.StructField(c, T.DoubleType()) for c in ("accuracy", "precision", "recall", "f1", "roc_auc")])
    return test.sparkSession.createDataFrame([row], schema)
