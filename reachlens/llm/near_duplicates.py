"""Joining documents whose word n-grams overlap: near duplicates by Jaccard similarity.

1. Equal texts form one class, which is handled once.
2. MinHash signatures are cut into bands. Classes that share a band's hash are
   candidates; linked to the smallest class of their bucket, they form clusters.
3. Within a cluster, full n-gram sets are compared. Large clusters are dealt to
   blocks, and each pair of blocks is a task of bounded size. Tasks return
   counts and spanning links, never all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.components import component_roots
from reachlens.llm.rolling import code_points, mixed, stretch_hashes
from reachlens.llm.rows import packed, unpacked
from reachlens.sources.tables import read_table, saved

NGRAM, SIMILARITY = 5, 0.8
#: Least chance that a pair of just ``SIMILARITY`` shares a band.
RECALL = 0.999
#: Hashes in each band.
BAND_ROWS = 5
#: Characters of text in a block of a cluster, on average.
BLOCK_CHARS = 8_000_000


def band_count(similarity: float = SIMILARITY, recall: float = RECALL, rows: int = BAND_ROWS) -> int:
    """Bands of ``rows`` hashes that catch a pair of ``similarity`` with a chance of ``recall``."""
    return max(1, math.ceil(math.log(1 - recall) / math.log(1 - similarity**rows))) if similarity < 1 else 1


def word_ngrams(text: str | None, n: int = NGRAM) -> np.ndarray:
    """Hashes of the distinct ``n``-word stretches, regardless of case and white space.

    A text of fewer words has one, made of all of them; one without words has none.
    """
    words = (text or "").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    n = min(n, len(words))
    return np.unique(stretch_hashes(code_points(" ".join(words)), starts[: len(words) - n + 1], ends[n - 1 :]))


def minhash_bands(ngrams: np.ndarray, bands: int, rows: int = BAND_ROWS) -> np.ndarray:
    """One hash per band of the set's MinHash signature."""
    factors = mixed(np.arange(1, bands * rows + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(ngrams), 1024):
        part = ngrams[at : at + 1024]
        least = np.minimum(least, (factors[:, None] * (part ^ (part >> np.uint64(29)))[None, :]).min(axis=1))
    weights = mixed(np.arange(1, rows + 1, dtype=np.uint64)) | np.uint64(1)
    return mixed((mixed(least.reshape(bands, rows)) * weights).sum(axis=1, dtype=np.uint64)).view(np.int64)


def similar_sets(
    sets: list[np.ndarray], similarity: float, side: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """How many sets each one is linked to, and the first set of those connected to it.

    With ``side``, only sets of different sides are compared.

    Frequent n-grams are compared by a matrix product, the others by lists of
    the sets that hold them. Memory stays in proportion to the sets' total size.
    """
    count, sizes = len(sets), np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(count), sizes)
    _, grams, shared = np.unique(flat, return_inverse=True, return_counts=True)
    often = shared * 8 > count
    column = np.cumsum(often) - 1
    frequent = np.zeros((count, int(often.sum())), np.float32)
    is_often = often[grams]
    frequent[owner[is_often], column[grams[is_often]]] = 1
    rare = ~is_often & (shared[grams] > 1)
    rare_owner, rare_gram = owner[rare], grams[rare]
    holders = rare_owner[np.argsort(rare_gram, kind="stable")]
    ends = np.cumsum(np.bincount(rare_gram, minlength=len(shared)))
    bounds = np.searchsorted(rare_owner, np.arange(count + 1))

    links, root = np.zeros(count, np.int64), np.arange(count)
    step = max(1, min(count, (1 << 24) // max(1, count)))
    for first in range(0, count, step):
        common = frequent[first : first + step] @ frequent.T
        for i in range(first, min(first + step, count)):
            row = common[i - first]
            own = rare_gram[bounds[i] : bounds[i + 1]]
            if len(own):
                row = row + np.bincount(np.concatenate([holders[ends[g - 1] if g else 0 : ends[g]] for g in own]), minlength=count)
            hit = row >= similarity * (sizes + sizes[i] - row) - 1e-6
            hit[i] = False
            if side is not None:
                hit &= side != side[i]
            links[i] = hit.sum()
            if links[i]:
                roots = np.unique(np.append(root[hit], root[i]))
                if len(roots) > 1:
                    root[np.isin(root, roots)] = roots[0]
    return links, root


def _signatures(bands: int):
    @F.pandas_udf("array<long>")
    def signature(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            sets = map(word_ngrams, texts)
            yield pd.Series([minhash_bands(s, bands) if len(s) else None for s in sets], dtype=object)

    return signature


def _compare(similarity: float):
    def compare(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sets = [word_ngrams(t) for t in table["text"].to_pylist()]
        low, high = (key[i].as_py() for i in (1, 2))
        links, root = similar_sets(sets, similarity, None if low == high else table["block"].to_numpy())
        node = table["node"]
        return pa.table({"node": node, "root": node.take(pa.array(root)), "links": links})

    return compare


def _with_node(docs: DataFrame, doc_id: str, text: str, without: list[str]) -> DataFrame:
    """``row``, ``id``, ``text`` and ``node``, which stands for all equal texts; null texts count as empty."""
    own = F.coalesce(F.col(text), F.lit(""))
    return docs.select(packed(docs, without), F.col(doc_id).alias("id"), own.alias("text"), F.unhex(F.md5(own)).alias("node"))


def _rooted_texts(base: DataFrame, similarity: float, recall: float) -> DataFrame:
    """Each distinct text's ``node``, smallest ``id``, ``copies``, ``links`` and ``root``, the node that stands for its class."""
    signed = base.select("node", "id", _signatures(band_count(similarity, recall))("text").alias("bands"))
    texts = saved(
        signed.groupBy("node").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.any_value("bands").alias("bands")),
        "distinct_texts",
    )

    buckets = texts.select("node", F.posexplode("bands").alias("band", "hash"))
    smallest = buckets.groupBy("band", "hash").agg(F.min("node").alias("least"), F.count("*").alias("members"))
    stars = buckets.join(smallest.where("members > 1"), ["band", "hash"]).select(F.col("node").alias("a"), F.col("least").alias("b"))
    clusters = component_roots(stars)
    clusters = saved(clusters.unionByName(clusters.select(F.col("root").alias("node"), "root").distinct()), "clusters")

    # One document brings the text of its class, so a hot group of copies isn't moved.
    bearers = clusters.join(texts.select("node", "id"), "node").withColumnsRenamed({"node": "of", "id": "bearer"})
    members = (
        base.select("node", "id", "text")
        .join(bearers, (F.col("node") == F.col("of")) & F.col("id").eqNullSafe(F.col("bearer")))
        .select("node", "root", "text")
        .dropDuplicates(["node"])
    )
    members = saved(members, "candidates")
    blocks = members.groupBy("root").agg(F.ceil(F.sum(F.length("text")) / BLOCK_CHARS).alias("blocks"))
    dealt = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")))
    # A block meets each other one once, and itself in a task of its own.
    tasks = F.transform(
        F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
        lambda other: F.struct(F.least("block", other).alias("low"), F.greatest("block", other).alias("high")),
    )
    tasked = dealt.select("root", "node", "text", "block", F.inline(tasks))
    compared = tasked.groupBy("root", "low", "high").applyInArrow(_compare(similarity), "node binary, root binary, links long")
    compared = saved(compared, "links")

    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    roots = component_roots(compared.select(F.col("node").alias("a"), F.col("root").alias("b")))
    known = texts.join(links, "node", "left").join(roots, "node", "left")
    return known.select("node", "id", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "node").alias("root"))


def near_duplicate_classes(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The columns of ``docs`` but for the text, with ``class_id``, ``n_copies`` and ``n_links``.

    Documents belong to one class if their texts are equal or a chain of links
    connects them, where linked texts have word n-gram sets of at least
    ``similarity``. ``class_id`` is the smallest document id of the class,
    ``n_copies`` the number of documents with just this text, and ``n_links``
    the number of different texts linked to it.

    Null texts count as empty; empty texts are copies of each other and link to
    nothing. Repeated rows and ids are kept. If all ids of a class are null, so
    is its ``class_id``.
    """
    base = _with_node(docs, doc_id, text, [text])
    known = _rooted_texts(base, similarity, recall)
    ids = known.groupBy("root").agg(F.min("id").alias("class_id"))
    classes = known.join(ids, "root").select(F.col("node").alias("of"), "class_id", "copies", "links")
    return unpacked(
        base.select("row", "node").join(classes, F.col("node") == F.col("of")),
        docs.columns,
        class_id=F.col("class_id"),
        n_copies=F.col("copies"),
        n_links=F.col("links"),
    )


def one_of_each_class(
    docs: DataFrame, similarity: float = SIMILARITY, recall: float = RECALL, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """One row of ``docs`` for each class of near duplicates, with all its columns.

    It is the row with the smallest id; a null id comes last. Of several texts
    with that id, the one with the smallest hash stays, and of rows equal in id
    and text any one.
    """
    base = _with_node(docs, doc_id, text, [])
    known = _rooted_texts(base, similarity, recall)
    # A struct compares null ids as equal.
    chosen = known.groupBy("root").agg(F.min(F.struct(F.col("id").isNull().alias("last"), "id", "node")).alias("least"))
    chosen = chosen.select(F.struct("least.id", "least.node").alias("chosen"))
    # Repeated rows shrink to one before they are moved, so many of them need no task of their own.
    single = base.groupBy(F.struct("id", "node").alias("key")).agg(F.first("row").alias("row"))
    return unpacked(single.join(chosen, F.col("key") == F.col("chosen")), docs.columns)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class, copies and links of every row of ``documents``."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
