"""Near duplicates, components and line deduplication against brute force on small made-up rows."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from reachlens.llm import near_duplicates as near
from reachlens.llm.components import component_roots
from reachlens.llm.line_spread import _least_sites, remove_boilerplate


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def _roots(nodes, linked):
    root = {n: n for n in nodes}
    for a, b in linked:
        low, high = sorted((root[a], root[b]))
        root = {n: low if r == high else r for n, r in root.items()}
    return root


def _made_up_documents():
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    docs = []
    for _ in range(12):
        text = [word() for _ in range(rng.randint(60, 120))]
        for _ in range(rng.randint(1, 6)):
            edited = list(text)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = word()
            docs.append(" ".join(edited))
    return [*docs, docs[0], docs[0].upper(), None, "", "  ", "two words", "two words", "word " * 5000, "x" * 100_000]


@pytest.mark.parametrize("block_chars", [8_000_000, 700])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, block_chars):
    monkeypatch.setattr(near, "BLOCK_CHARS", block_chars)
    texts = _made_up_documents()
    # "text0" and "row" are extra columns whose names the job uses itself.
    docs = spark.createDataFrame([(i, t, "a", i) for i, t in enumerate(texts)], "doc_id long, text string, row string, node int")
    got = {r.doc_id: r for r in near.near_duplicate_classes(docs).collect()}
    sets = [_shingles(t) for t in texts]
    alike = lambda a, b: bool(sets[a] and sets[b]) and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    same = lambda a, b: (texts[a] or "") == (texts[b] or "")
    pairs = [(a, b) for a in range(len(texts)) for b in range(a) if same(a, b) or alike(a, b)]
    want = _roots(range(len(texts)), pairs)
    assert len(got) == len(texts)
    for i in range(len(texts)):
        others = {texts[j] or "" for j in range(len(texts)) if alike(i, j) and not same(i, j)}
        assert (got[i].class_id, got[i].n_links) == (want[i], len(others)), texts[i]
        assert got[i].n_copies == sum(same(i, j) for j in range(len(texts)))
        assert (got[i].row, got[i].node) == ("a", i)


def test_repeated_and_null_ids_are_kept(spark):
    rows = [(1, "a b c d e f"), (1, "a b c d e f"), (None, "g h i j k l"), (1, "m n o p q r")]
    got = near.near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0, r.n_copies) for r in got) == [(0, 0, 1), (1, 1, 1), (1, 1, 2), (1, 1, 2)]
    assert near.near_duplicate_classes(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_one_row_of_each_class_stays_with_null_and_repeated_ids(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [
        (None, "unique text without an id", "a"), (None, "another text without an id", "b"),
        (1, "a b c d e f", "a"), (1, "a b c d e f", "a"), (2, "a b c d e f", "b"),
        (3, long, "a"), (1, long + " end", "b"), (None, long, "c"),
        (None, "twice without an id", "a"), (None, "twice without an id", "a"),
        (5, None, "a"), (4, "", "b"),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    want = [rows[0], rows[1], rows[2], rows[6], rows[8], rows[11]]
    assert sorted(map(tuple, kept.collect()), key=str) == sorted(want, key=str)
    assert corpus_pipeline.one_of_each_group(spark, docs.limit(0), "").count() == 0


def test_bands_reach_the_recall():
    for similarity in (0.6, 0.8, 0.95):
        bands = near.band_count(similarity, 0.99)
        assert 1 - (1 - similarity**near.BAND_ROWS) ** bands >= 0.99


def test_rare_and_frequent_ngrams_count_alike():
    rng = np.random.default_rng(3)
    common = np.arange(40, dtype=np.uint64)
    sets = [np.unique(np.concatenate([common[: rng.integers(20, 40)], 100 + 7 * (i // 3) + np.arange(6, dtype=np.uint64)])) for i in range(60)]
    links, _ = near.similar_sets(sets, 0.8)
    jaccard = lambda a, b: len(np.intersect1d(a, b)) / len(np.union1d(a, b))
    assert links.tolist() == [sum(jaccard(a, b) >= 0.8 for j, b in enumerate(sets) if j != i) for i, a in enumerate(sets)]


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 202), (202, 200)]
    names = {n: m for n, m in zip({x for e in edges for x in e}, rng.sample(range(1000), 300))}
    edges = [(names[a], names[b]) for a, b in edges]
    want = _roots(names.values(), edges)
    got = {r.node: r.root for r in component_roots(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: r for n, r in want.items() if n != r}


def _expected_lines(rows, min_sites):
    sites, first = defaultdict(set), {}
    for doc_id, text, site in sorted(rows, key=lambda r: r[0]):
        for at, line in enumerate((text or "").split("\n")):
            sites[line].add(site or "")
            first.setdefault(line, (doc_id, at))
    keep = lambda i, at, line: not line.strip(" ") or len(sites[line]) < min_sites or first[line] == (i, at)
    return {i: None if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if keep(i, at, x)) for i, t, _ in rows}


def test_lines_on_many_sites_stay_once(spark):
    rng = random.Random(4)
    lines = [f"line {i}" for i in range(30)] + ["", " ", "a\tb"]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randint(1, 12))), f"s{rng.randint(0, 9)}") for i in range(60)]
    rows += [(60, None, "s1"), (61, "", None), (62, "line 1\nline 1\nown", None), (63, "z" * 100_000 + "\nline 2", "s2")]
    docs = spark.createDataFrame([(*r, 1, "d") for r in rows], "doc_id long, text string, source string, pos int, doc string")
    got = remove_boilerplate(docs, min_sites=5)
    assert got.columns == [*docs.columns, "n_lines", "n_removed"]
    result = {r.doc_id: r for r in got.collect()}
    assert {i: r.text for i, r in result.items()} == _expected_lines(rows, 5)
    assert all(r.pos == 1 and r.n_removed <= r.n_lines for r in result.values()) and result[60].n_lines == 0
    assert remove_boilerplate(docs.limit(0)).count() == 0


def test_repeated_rows_lose_the_same_lines(spark):
    rows = [(1, "x\ny", "a"), (1, "x\ny", "a"), (1, "other\nx", "b"), (2, "x", "c")]
    got = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string"), min_sites=3)
    texts = sorted(r.text for r in got.collect())
    assert len(texts) == 4 and sum("x" in t for t in texts) in (1, 2) and "" in texts


def test_blank_lines_of_windows_texts_stay(spark):
    rows = [(i, f"first {i}\r\n\r\nsecond {i}\r\n \t\r\nfooter\r\n", f"s{i}") for i in range(9)]
    got = remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.text for r in got} == {i: t if i == 0 else t.replace("footer\r\n", "") for i, t, _ in rows}


def test_one_more_word_changes_the_site_limit_by_one_at_most(spark):
    words = spark.range(1, 80).select(F.col("id").alias("n"), _least_sites(F.col("id"), 8, 2).alias("sites")).collect()
    sites = [r.sites for r in words]
    assert sites[0] == 8 and sites[-1] == 2 and set(np.diff(sites)) == {0, -1} and sites[48:50] == [3, 2]


def test_long_lines_go_from_few_sites_on(spark):
    passage = lambda name, words=50: " ".join(f"{name}{i}" for i in range(words))
    spread, hot, lone, short = passage("a"), passage("b"), passage("c"), passage("d", 49)
    rows = [(1, f"one\n{spread}\n{short}", "s1"), (2, f"{spread}\ntwo\n{short}", "s2"), (3, f"three\n{lone}", "s1"), (4, f"four\n{lone}", "s1")]
    rows += [(10 + i, f"{hot}\nown {i}", "s3") for i in range(8)]
    got = {r.doc_id: r.text for r in remove_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    want = {i: t for i, t, _ in rows} | {2: f"two\n{short}"} | {10 + i: f"own {i}" for i in range(1, 8)}
    assert got == want


def test_copies_of_whole_documents_can_keep_their_lines(spark):
    passage = lambda name: " ".join(f"{name}{i}" for i in range(60))
    text = "\n".join(map(passage, "abc"))
    rows = [(1, text, "s1"), (2, f"{text}\nedited", "s2"), (3, "\n".join(map(passage, "xyza")), "s3")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in remove_boilerplate(docs, copy_share=0.5).collect()}
    assert got == {1: text, 2: f"{text}\nedited", 3: "\n".join(map(passage, "xyz"))}
    assert {r.doc_id: r.text for r in remove_boilerplate(docs).collect()}[2] == "edited"
