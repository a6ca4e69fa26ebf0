"""Manifests against trees built level by level in plain Python."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from reachlens.llm import merkle


def _hash(text):
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes):
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][i : i + 2])) for i in range(0, len(levels[-1]), 2)])
    return levels


def _proof(levels, i):
    proof = []
    for level in levels[:-1]:
        first = i - i % 2
        proof.append(("".join(level[first:i]), "".join(level[i + 1 : first + 2])))
        i //= 2
    return proof


@pytest.mark.parametrize("digits", [1, 2, merkle.DIGITS])
def test_proofs_equal_plain_trees(spark, monkeypatch, digits):
    monkeypatch.setattr(merkle, "DIGITS", digits)
    monkeypatch.setattr(merkle._unfolded, "__defaults__", (digits - 1,))
    sizes = {None: 3, "": 1, "de": 2, "en": 37, "z": 4, "é": 9}
    rows = [(g, i * 3 + 1, _hash(f"{g}{i}"), "kept") for g, n in sizes.items() for i in range(n)]
    trees = {g: _levels([r[2] for r in rows if r[0] == g]) for g in sizes}
    top = _levels([tree[-1][0] for tree in trees.values()])
    want = {}
    for place, (g, tree) in enumerate(trees.items()):
        for i in range(sizes[g]):
            want[g, i * 3 + 1] = (tree[-1][0], top[-1][0], _proof(tree, i) + _proof(top, place))
    random.Random(1).shuffle(rows)
    # "tree" is an extra column whose name the job uses itself.
    leaves = spark.createDataFrame(rows, "lang string, doc_id long, leaf string, tree string").repartition(6)
    got = merkle.add_proofs(leaves).withColumn("folded", merkle.folded_root(F.col("leaf"), F.col("proof"))).collect()
    assert {(r.lang, r.doc_id): (r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got} == want
    assert len(got) == len(rows) and all(r.folded == r.root and r.tree == "kept" for r in got)


def test_changed_rows_do_not_fold_to_the_root(spark):
    leaf = merkle.leaf_hash(F.col("doc_id"), F.col("text"))
    docs = spark.createDataFrame([(i, None if i % 5 == 0 else "ü" * i) for i in range(20)], "doc_id long, text string")
    proofs = merkle.add_proofs(docs.select(F.lit("x").alias("lang"), "doc_id", "text", leaf.alias("leaf")))
    changed = proofs.withColumn("text", F.when(F.col("doc_id") == 7, F.concat("text", F.lit(" "))).otherwise(F.col("text")))
    wrong = changed.where(merkle.folded_root(leaf, F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in wrong.collect()] == [7]
    (row,) = proofs.where("doc_id = 2").collect()
    assert row.leaf == _hash("1:24:üü") and proofs.where("doc_id = 5").first().leaf == _hash("1:5-")


def test_null_and_repeated_ids_and_single_rows(spark):
    rows = [("a", None, _hash("1")), ("a", 5, _hash("2")), ("a", 5, _hash("2")), ("a", 5, _hash("0"))]
    leaves = spark.createDataFrame(rows, "lang string, doc_id long, leaf string")
    got = merkle.add_proofs(leaves)
    assert got.count() == 4 and got.where(merkle.folded_root(F.col("leaf"), F.col("proof")) == F.col("root")).count() == 4
    (alone,) = merkle.add_proofs(leaves.limit(1)).collect()
    assert alone.leaf == alone.subroot == alone.root and alone.proof == []
    assert merkle.add_proofs(leaves.limit(0)).count() == 0
