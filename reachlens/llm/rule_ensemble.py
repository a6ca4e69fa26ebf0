"""A quality classifier made of weighted rules on text statistics.

Shallow trees are grown on labelled documents. Each path from a root is a rule,
a conjunction of limits on statistics. A logistic regression with an L1 penalty
weighs the rules and drops most of them. What remains is compiled into one
Spark column expression, so scoring needs neither a model file nor Python.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.rows import packed, unpacked
from reachlens.sources.tables import read_table, saved

#: Labelled documents that the ensemble is fitted on at most, chosen by hash.
MAX_TRAINING_ROWS = 20_000
TREES, DEPTH = 24, 3
PENALTY = 0.002
SEED = 17


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics that rules can test, each from the whole text; 0 for empty and null texts."""
    chars = F.coalesce(F.length(text), F.lit(0))
    words, lines = F.split(text, r"\s+"), F.split(text, "\n")
    rate = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0)).cast("double")
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    return {
        "chars": F.log1p(chars),
        "word_length": rate(chars, F.size(words)),
        "distinct_words": rate(F.size(F.array_distinct(words)), F.size(words)),
        "distinct_lines": rate(F.size(F.array_distinct(lines)), F.size(lines)),
        "upper": rate(F.length(text) - F.length(F.regexp_replace(text, r"\p{Lu}+", "")), chars),
        "digits": rate(F.length(text) - F.length(F.regexp_replace(text, "[0-9]+", "")), chars),
        "symbols": rate(count(r"[#*$%&|<>=@~^\\{}\[\]_]"), F.size(words)),
        "shouts": rate(count("[!?]"), F.size(words)),
        "stops": rate(count(r"[.,;:]"), F.size(words)),
    }


@dataclass(frozen=True)
class Rule:
    """Limits that must all hold: (statistic, "above" or not, limit)."""

    limits: tuple[tuple[str, bool, float], ...]

    def column(self, statistics: Column | None = None) -> Column:
        """The rule over columns, or over the fields of ``statistics``."""
        of = F.col if statistics is None else statistics.getField
        tests = [of(name) > limit if above else of(name) <= limit for name, above, limit in self.limits]
        return reduce(lambda a, b: a & b, tests)


@dataclass(frozen=True)
class RuleEnsemble:
    intercept: float
    weights: dict[Rule, float]

    def score(self, statistics: Column) -> Column:
        """Chance of label 1, from a struct with the fields of ``text_statistics``.

        The struct is the argument of a function, so that each statistic is taken
        once per text, however many rules test it and wherever the score is used.
        """

        def chance(s: Column) -> Column:
            terms = [F.when(rule.column(s), weight).otherwise(0.0) for rule, weight in self.weights.items()]
            return 1 / (1 + F.exp(-reduce(lambda a, b: a + b, terms, F.lit(self.intercept))))

        return F.get(F.transform(F.array(statistics), chance), F.lit(0))


def _paths(node, names: list[str], limits: dict[tuple[str, bool], float]) -> list[Rule]:
    """Rules of the nodes below ``node`` in a fitted tree; a path keeps a statistic's tightest limits."""
    here = [Rule(tuple((*key, limit) for key, limit in sorted(limits.items())))] if limits else []
    if not node.getClass().getSimpleName() == "InternalNode":
        return here
    name, limit = names[node.split().featureIndex()], node.split().threshold()
    # A child that holds just when its sibling doesn't adds nothing, so only one side of the root's split is a rule.
    left = _paths(node.leftChild(), names, {**limits, (name, False): min(limit, limits.get((name, False), limit))})
    right = _paths(node.rightChild(), names, {**limits, (name, True): max(limit, limits.get((name, True), limit))})
    return here + left + (right if limits else right[1:])


def fit_rules(labelled: DataFrame, names: list[str], label: str = "label") -> RuleEnsemble:
    """Fits an ensemble on a table of statistics with a 0/1 label.

    Without rows, or with one label only, the ensemble is a constant.
    """
    counts = {r[label]: r["count"] for r in labelled.groupBy(label).count().collect()}
    if len(counts) < 2:
        return RuleEnsemble({(): 0.0, (0,): -4.0, (1,): 4.0}[tuple(counts)], {})
    vectors = VectorAssembler(inputCols=names, outputCol="features").transform(labelled)
    forest = RandomForestClassifier(
        labelCol=label, numTrees=TREES, maxDepth=DEPTH, minInstancesPerNode=5, featureSubsetStrategy="0.5", seed=SEED
    ).fit(vectors)
    rules = dict.fromkeys(rule for tree in forest.trees for rule in _paths(tree._java_obj.rootNode(), names, {}))
    rules = list(rules)
    if not rules:
        return RuleEnsemble(0.0, {})
    tested = labelled.select(label, *[rule.column().cast("double").alias(f"rule{i}") for i, rule in enumerate(rules)])
    tested = VectorAssembler(inputCols=[f"rule{i}" for i in range(len(rules))], outputCol="features").transform(tested)
    lasso = LogisticRegression(labelCol=label, elasticNetParam=1.0, regParam=PENALTY, maxIter=60, standardization=False)
    fitted = lasso.fit(tested)
    weights = {rule: float(w) for rule, w in zip(rules, fitted.coefficients.toArray()) if w}
    return RuleEnsemble(float(fitted.intercept), weights)


def training_rows(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """Statistics and label of up to ``max_rows`` labelled documents, chosen by a hash of their id."""
    chosen = labels.dropna().orderBy(F.xxhash64("doc_id", F.lit(SEED)), "doc_id", "label").limit(max_rows)
    joined = docs.select("doc_id", "text").join(F.broadcast(saved(chosen, "quality_labels")), "doc_id")
    statistics = text_statistics(F.col("text"))
    return saved(joined.select("label", *[c.alias(name) for name, c in statistics.items()]), "quality_training")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training, to measure the classifier: a third, by CRC-32 of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def score_quality(docs: DataFrame, ensemble: RuleEnsemble, text: str = "text") -> DataFrame:
    """``docs`` with ``score``, the chance that its quality is good, and ``predicted`` (score of 0.5 or more).

    Null texts count as empty, which are scored like any other. Every row is kept.
    """
    statistics = text_statistics(F.coalesce(F.col(text), F.lit("")))
    measured = F.struct(*[c.alias(name) for name, c in statistics.items()])
    scored = docs.select(packed(docs), ensemble.score(measured).alias("score"))
    return unpacked(scored, docs.columns, score=F.col("score"), predicted=(F.col("score") >= 0.5).cast("int"))


def fit_quality(docs: DataFrame, labels: DataFrame) -> RuleEnsemble:
    """The ensemble for ``docs``, fitted on ``labels`` (doc_id, quality) outside the held-out third."""
    known = labels.where(~is_held_out()).select("doc_id", F.col("quality").cast("double").alias("label"))
    return fit_rules(training_rows(docs, known), list(text_statistics(F.col("text"))))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    ensemble = fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, ensemble).select("doc_id", is_held_out().alias("held_out"), "score", "predicted")
