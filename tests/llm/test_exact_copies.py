"""Exact copies against a grouping by normalised text in plain Python and in SQL."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from reachlens.llm import exact_copies, reference_sql
from tests.conftest import assert_rows_match, duck, rows_of, sf_dir

TEXTS = [
    "one text", "one  text", "one\ttext", "one\n\r text", " one text", "one text ", "One text", "one text", "one text",
    None, "", " ", "\n\n", "\x0b\x0c", "x" * 100_000, "x" * 100_000 + " ", *["often"] * 30,
]


def _expected(rows):
    plain = {i: re.sub(r"[ \t-\r]+", " ", text or "") for i, text in rows}
    groups = {}
    for i, text in plain.items():
        groups.setdefault(text, []).append(i)
    return {i: (min(groups[t]), len(groups[t]), i == min(groups[t]), hashlib.sha256(t.encode()).hexdigest()) for i, t in plain.items()}


@pytest.mark.parametrize("frequent", [exact_copies.FREQUENT, 2])
def test_copies_equal_grouping_by_text(spark, monkeypatch, frequent):
    monkeypatch.setattr(exact_copies, "FREQUENT", frequent)
    rows = [((i * 7) % 101, text) for i, text in enumerate(TEXTS)]
    # The extra columns have names that the job uses itself.
    docs = spark.createDataFrame([(*row, "a", 1) for row in rows], "doc_id long, text string, digest string, keep int").repartition(5)
    got = exact_copies.mark_copies(docs)
    assert got.columns == ["doc_id", "digest", "keep", "keep_id", "group_size", "kept", "text_sha256"]
    assert {r.doc_id: tuple(r)[3:] for r in got.collect()} == _expected(rows)


@pytest.mark.parametrize("frequent", [exact_copies.FREQUENT, 2])
def test_texts_are_told_apart_when_digests_are_equal(spark, monkeypatch, frequent):
    monkeypatch.setattr(exact_copies, "digest", lambda plain: F.lit("same for all"))
    monkeypatch.setattr(exact_copies, "FREQUENT", frequent)
    rows = [(i, f"text {i % 7}") for i in range(40)]
    got = exact_copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string").repartition(4))
    assert {r.doc_id: (r.keep_id, r.group_size) for r in got.collect()} == {i: (i % 7, len(range(i % 7, 40, 7))) for i, _ in rows}


def test_null_and_repeated_ids(spark):
    rows = [(None, "a"), (2, "a"), (1, "b"), (1, "b"), (3, "b"), (None, "c")]
    got = exact_copies.mark_copies(spark.createDataFrame(rows, "doc_id long, text string")).drop("text_sha256").collect()
    want = [(None, 2, 2, False), (2, 2, 2, True), (1, 1, 3, True), (1, 1, 3, True), (3, 1, 3, False), (None, None, 1, True)]
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, want))
    assert exact_copies.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_documents_match_sql(spark):
    for folder in ("sf0.01", "odd"):
        want = duck(reference_sql("exact_copies"), sf_dir(folder), ["documents"])
        assert_rows_match(rows_of(exact_copies.exact_copies(spark, sf_dir(folder))), want)
