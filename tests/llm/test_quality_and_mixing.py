"""Quality classifier, adaptive rules and source mixing on small made-up rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from reachlens.llm import mixing, quality_rules, rule_ensemble


def _prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijk", k=rng.randint(2, 9))) for _ in range(n)) + "."


def _labelled(rng, n):
    """Made-up texts; every third is noisy and has quality 0."""
    noisy = lambda text: " ".join(w + rng.choice(["###", "%%%", "!!"]) for w in text.upper().split())
    return [(i, noisy(_prose(rng, 60)) if i % 3 == 0 else _prose(rng, rng.randint(40, 90)), int(i % 3 > 0)) for i in range(n)]


def test_classifier_is_right_on_held_out_documents(spark):
    rows = _labelled(random.Random(1), 450)
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, ""), (902, "x" * 50_000)], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (3, None)], "doc_id long, quality int")
    ensemble = rule_ensemble.fit_quality(docs, labels)
    scored = rule_ensemble.score_quality(docs.withColumn("chars", F.lit("own")), ensemble)
    assert scored.count() == 453 and scored.where("score is null or score < 0 or score > 1 or chars <> 'own'").count() == 0
    held = scored.where(rule_ensemble.is_held_out()).join(labels, "doc_id")
    assert held.where("predicted = quality").count() >= 0.95 * held.count() > 100


@pytest.mark.parametrize("quality", [[], [1, 1]])
def test_classifier_without_two_labels_is_constant(spark, quality):
    docs = spark.createDataFrame([(i, "some text") for i in range(4)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, q in enumerate(quality)], "doc_id long, quality int")
    scores = {r.score for r in rule_ensemble.score_quality(docs, rule_ensemble.fit_quality(docs, labels)).collect()}
    assert len(scores) == 1


def test_counts_of_a_text():
    assert quality_rules.count_text(None) == quality_rules.count_text(" \n ") == (0,) * 6
    words, chars, symbols, lines, repeated_lines, repeated = quality_rules.count_text("a b c a b c\n#x\n\n#x\u00a0y\n#x")
    assert (words, chars, symbols, lines, repeated_lines) == (9, 14, 3, 4, 1)
    assert repeated == 6
    assert quality_rules.count_text("a a a a")[5] == 4


def test_rules_keep_what_is_usual_for_a_source(spark):
    rng = random.Random(3)
    marked = lambda n: " ".join("#" + w for w in _prose(rng, n).split())
    rows = [(i, _prose(rng, 80), "en", "news") for i in range(250)] + [(i, marked(80), "en", "tags") for i in range(250, 500)]
    rows += [(500, marked(80), "en", "news"), (501, "short", "en", "news"), (502, None, None, None), (503, "a b c " * 40, "en", "news")]
    rows += [(504, _prose(rng, 80), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {r.doc_id: r for r in quality_rules.judge_quality(docs.withColumn("docs", F.lit(7))).collect()}
    assert len(got) == len(rows) and all(got[i].kept for i in range(500)) and got[504].kept
    assert not got[500].kept and not got[500].base_failed
    assert got[501].base_failed and got[502].base_failed and got[503].base_failed
    assert quality_rules.judge_quality(docs.limit(0)).count() == 0


def _budgets(spark, rows, weights, budget, epochs=1):
    leaves = spark.createDataFrame(rows, "a string, b string, supply long")
    return {(r.a, r.b): round(r.budget, 3) for r in mixing.leaf_budgets(leaves, ["a", "b"], weights, budget, max_epochs=epochs).collect()}


def test_shortage_goes_to_siblings_before_others(spark):
    rows = [("x", "p", 10), ("x", "q", 500), ("y", "p", 400), ("y", "q", 400)]
    weights = {"a": {"x": 0.5, "y": 0.5}, "b": {"p": 0.5, "q": 0.5}}
    assert _budgets(spark, rows, weights, 400) == {("x", "p"): 10, ("x", "q"): 190, ("y", "p"): 100, ("y", "q"): 100}
    scarce = [("x", "p", 10), ("x", "q", 20), ("y", "p", 400), ("y", "q", 400)]
    assert _budgets(spark, scarce, weights, 400) == {("x", "p"): 10, ("x", "q"): 20, ("y", "p"): 185, ("y", "q"): 185}
    assert _budgets(spark, scarce, weights, 400, epochs=4)[("x", "q")] == 80
    assert sum(_budgets(spark, scarce, weights, 10**9).values()) == 830


def test_mix_hits_its_budget_and_repeats_by_epochs(spark, monkeypatch):
    monkeypatch.setattr(mixing, "SLICE_DOCS", 50)
    rng = random.Random(5)
    rows = [(i, "hot" if i % 3 else rng.choice("abc"), rng.randint(1, 20)) for i in range(3000)] + [(9000, None, 5), (None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, kind string, size long").withColumn("copies", F.lit("old"))
    weights = {"kind": {"hot": 0.4, "a": 0.3, "b": 0.2, "c": 0.1}}
    mix = lambda seed: mixing.mix_documents(docs, {"kind": F.col("kind")}, weights, F.col("size"), budget=15_000, max_epochs=3, seed=seed)
    got = mix(1)
    by_kind = {r.kind: r.tokens for r in got.groupBy("kind").agg(F.sum(F.col("n_tokens") * F.col("copies")).alias("tokens")).collect()}
    supply = sum(r[2] for r in rows if r[1] == "a")
    assert abs(by_kind["hot"] - by_kind["c"] * 4) <= 60 and by_kind["a"] == pytest.approx(min(3 * supply, by_kind["c"] * 3), abs=60)
    assert abs(sum(by_kind.values()) - 15_000) <= 60
    assert got.groupBy("doc_id").count().where("count > 1").count() == 0
    key = lambda df: sorted((r.doc_id or 0, r.copies) for r in df.collect())
    assert key(mix(1)) == key(got) != key(mix(2))
    assert mixing.mix_documents(docs.limit(0), {"kind": F.col("kind")}, weights, F.col("size")).count() == 0
