"""Aligning the tokens that two tokenizers make of the same text.

Both token lists are laid out over the text's bytes. Dictionaries lead from the
offset where a token ends to its place in the list; the offsets that both
dictionaries hold cut the lists into groups, and inside a group every two tokens
that overlap are linked.

No token of either tokenizer holds a space that follows another character, so
texts are cut there, and each distinct stretch is encoded and aligned once.
"""

from __future__ import annotations

import functools
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.byte_pairs import WORDS, PairMerger, ship_tokenizer
from reachlens.llm.frequent_keys import join_values
from reachlens.llm.text_slices import with_text_results
from reachlens.sources.tables import read_table, saved

#: A space and what follows, up to the next space after another character; white space at the end belongs to the last stretch.
STRETCHES = re.compile(r" \s*(?:\S+(?:(?! )\s+\S+)*(?:\s+\Z)?)?")
#: Characters of stretches, with 60 more for each, that an aligner remembers before it starts afresh.
KNOWN_CHARS = 16_000_000
#: Stretches that are encoded in a row.
UNIT = 1000
#: A pair of ids that makes up over one in so many links is looked up in a broadcast table, of fewer rows than this.
FREQUENT = 200_000

COUNTS = ["n_a", "n_b", "n_groups", "n_links"]
LINK = T.StructType([T.StructField(c, T.IntegerType()) for c in ("a", "b", "times")])
ALIGNED = T.StructType(
    [*[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("groups", T.StringType()), T.StructField("links", T.ArrayType(LINK))]
)


def _units(stretches: list[str]) -> Iterator[list[str]]:
    """Stretches that can be encoded in a row; white space at the end would run into the next one."""
    unit: list[str] = []
    for stretch in stretches:
        alone = stretch[-1].isspace()
        if unit and (alone or len(unit) == UNIT):
            yield unit
            unit = []
        unit.append(stretch)
        if alone:
            yield unit
            unit = []
    if unit:
        yield unit


class Aligner:
    """Aligns texts, each distinct stretch once."""

    def __init__(self, bytes_file: str, pieces_file: str) -> None:
        import sentencepiece
        import tiktoken

        vocabulary = PairMerger(bytes_file)
        special = set(vocabulary.special.values())
        ranks = {token: i for i, token in vocabulary.bytes_of.items() if i not in special}  # ids follow the order of merges
        self.a = tiktoken.Encoding("pairs", pat_str=WORDS.pattern, mergeable_ranks=ranks, special_tokens={})
        self.a_bytes = vocabulary.bytes_of
        self.b = sentencepiece.SentencePieceProcessor(model_file=pieces_file)
        as_bytes = lambda i, piece: bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
        self.b_bytes = [as_bytes(i, self.b.id_to_piece(i)) for i in range(self.b.get_piece_size())]
        # How an id is written inside a group, then at the end of its part.
        self.a_names = np.array([f"{i}{end}" for end in ",|" for i in range(max(self.a_bytes) + 1)], dtype=object)
        self.b_names = np.array([f"{i}{end}" for end in ",;" for i in range(len(self.b_bytes))], dtype=object)
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(lambda: len(self.numbers))
        self.held = 0
        self.written: list[str | None] = []  # groups as text; None where a tokenizer changes the stretch
        self.sizes = np.zeros((0, 4), np.int64)
        self.links, self.begins = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def _learned(self, stretches: list[str]) -> Iterator[tuple[list[str | None], np.ndarray, np.ndarray]]:
        """For stretches in a row: their groups as text, the numbers of ``COUNTS``, and the links of all."""
        text = "".join(stretches)
        a, b = self.a.encode_ordinary(text), self.b.encode(text[1:], num_threads=1)  # B puts a space in front itself
        parts_a, parts_b = [self.a_bytes[i] for i in a], [self.b_bytes[i] for i in b]
        if not b"".join(parts_a) == text.encode() == b"".join(parts_b):
            if len(stretches) == 1:
                yield [None], np.zeros((1, 4), np.int64), np.zeros(0, np.int64)
                return
            half = len(stretches) // 2
            yield from self._learned(stretches[:half])
            yield from self._learned(stretches[half:])
            return
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = (np.cumsum(np.fromiter(map(len, parts), np.int64, len(parts))) for parts in (parts_a, parts_b))
        after_a, after_b = (dict(zip(ends.tolist(), range(1, len(ends) + 1))) for ends in (ends_a, ends_b))
        common = sorted(after_a.keys() & after_b.keys())
        cuts_a, cuts_b = (np.fromiter(map(after.__getitem__, common), np.int64, len(common)) for after in (after_a, after_b))
        # Between two neighbouring ends, of whichever list, lies one token of each: these are linked.
        ends = np.union1d(ends_a, ends_b)
        links = a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]

        last_a, last_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        last_a[cuts_a - 1], last_b[cuts_b - 1] = 1, 1
        names = np.empty(len(a) + len(b), dtype=object)
        # A group's B tokens stand after its A tokens.
        names[np.arange(len(a)) + np.repeat(np.append(0, cuts_b[:-1]), np.diff(cuts_a, prepend=0))] = self.a_names[a + last_a * (len(self.a_names) // 2)]
        names[np.arange(len(b)) + np.repeat(cuts_a, np.diff(cuts_b, prepend=0))] = self.b_names[b + last_b * (len(self.b_names) // 2)]
        stops = np.cumsum([len(s.encode()) for s in stretches])
        counts = np.stack([np.searchsorted(e, stops, "right") for e in (ends_a, ends_b, np.array(common), ends)], axis=1)
        names, places = names.tolist(), [0, *(counts[:, 0] + counts[:, 1]).tolist()]
        yield ["".join(names[i:j]) for i, j in pairwise(places)], np.diff(counts, axis=0, prepend=0), links

    def _learn(self, stretches: list[str]) -> None:
        learned = [found for unit in _units(stretches) for found in self._learned(unit)]
        self.held += sum(map(len, stretches)) + 60 * len(stretches)
        for written, _, _ in learned:
            self.written += written
        sizes = np.concatenate([s for _, s, _ in learned])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.links = np.concatenate([self.links, *[found for _, _, found in learned]])
        self.begins = np.concatenate([self.begins, self.begins[-1] + np.cumsum(sizes[:, 3])])

    def _links_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The different links of stretches, and how often each occurs."""
        known, times = np.unique(numbers, return_counts=True)
        count = self.begins[known + 1] - self.begins[known]
        ends = np.cumsum(count)
        links = self.links[np.repeat(self.begins[known] - ends + count, count) + np.arange(count.sum())]
        links, place = np.unique(links, return_inverse=True)
        return links, np.bincount(place, np.repeat(times, count), len(links)).astype(np.int32)

    def align(self, texts: list[str | None]) -> pa.StructArray:
        """What ``ALIGNED`` describes, for each text."""
        if self.held > KNOWN_CHARS:
            self._forget()
        number = self.numbers.__getitem__
        stretched = [np.array(list(map(number, STRETCHES.findall(" " + t))) if t else [], np.int64) for t in texts]
        new = list(islice(self.numbers, len(self.written), None))
        if new:
            self._learn(new)
        sizes, groups, links, times = np.zeros((len(texts), 4), np.int64), [], [], []
        for k, numbers in enumerate(stretched):
            written = [self.written[n] for n in numbers.tolist()]
            if None in written:
                numbers, written = numbers[:0], []
            sizes[k] = self.sizes[numbers].sum(axis=0)
            groups.append("".join(written)[:-1])
            found, often = self._links_of(numbers)
            links.append(found)
            times.append(often)
        ends = np.cumsum([0, *map(len, links)])
        flat = np.concatenate(links)
        parts = [(flat >> 32).astype(np.int32), flat.astype(np.int32), np.concatenate(times)]
        pairs = pa.StructArray.from_arrays(list(map(pa.array, parts)), LINK.names)
        columns = [*map(pa.array, sizes.T.copy()), pa.array(groups, pa.string()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)]
        return pa.StructArray.from_arrays(columns, ALIGNED.names)


@functools.lru_cache(maxsize=2)
def aligner(bytes_file: str, pieces_file: str) -> Aligner:
    """The aligner for two tokenizer files that Spark has shipped to this worker."""
    return Aligner(SparkFiles.get(bytes_file), SparkFiles.get(pieces_file))


def align_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with the struct ``aligned``: how two tokenizers' tokens of each text correspond.

    ``bytes_path`` is a byte-level BPE file of the tokenizers library, A, and
    ``pieces_path`` a sentencepiece model, B. ``aligned`` counts tokens, groups and
    links, has the ``groups`` as text (``a1,a2|b1;a3|b2,b3``) and the different
    ``links`` with how often each occurs.

    Null and empty texts have no tokens, and neither has a text that one of the
    tokenizers can't give back unchanged. Every row is kept.
    """
    files = [ship_tokenizer(docs.sparkSession, path) for path in (bytes_path, pieces_path)]
    return with_text_results(docs, {"aligned": text}, ALIGNED, lambda: aligner(*files).align, keep)


def score_links(aligned: DataFrame) -> DataFrame:
    """``aligned`` with ``n_best`` and ``count_sum`` in place of its links.

    A pair of ids counts in how many rows it is linked. ``count_sum`` adds these
    counts over the row's links; ``n_best`` tells how many of the links have the
    highest count that their A id has anywhere, ties included. Rows without links
    have zeros.
    """
    own = [c for c in aligned.columns if c != "aligned"]
    rest = F.struct(*[F.col("aligned")[c].alias(c) for c in ALIGNED.names if c != "links"])
    rows = aligned.select(F.monotonically_increasing_id().alias("place"), F.struct(*own).alias("row"), rest.alias("aligned"), "aligned.links")
    rows = saved(rows, "aligned_tokens")
    links = rows.select("place", F.inline("links"))
    counts = saved(links.groupBy("a", "b").agg(F.count("*").alias("count")), "link_counts")
    best = F.broadcast(counts.groupBy("a").agg(F.max("count").alias("highest")))  # one row for each id of A's vocabulary at most
    total = counts.agg(F.sum("count")).first()[0] or 0
    scored = join_values(links, counts.join(best, "a"), ["a", "b"], "count", total, FREQUENT)
    sums = scored.groupBy("place").agg(
        F.sum(F.when(F.col("count") == F.col("highest"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"),
    )
    found = rows.drop("links").join(sums, "place", "left")
    return found.select("row.*", "aligned", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_best", "count_sum")])


def token_alignment(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document, how the tokens of two vocabularies correspond, with a digest of the groups.

    ``tokenizers`` is the folder of both files, by default the one that TOKENIZER_DIR names.
    """
    paths = [os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), *paths, keep=["doc_id"])
    groups = F.col("aligned.groups")
    digest = F.when(groups == "", "").otherwise(F.sha2(groups, 256))
    scored = score_links(aligned.withColumn("aligned", F.col("aligned").withField("groups", digest)))
    return scored.select(
        "doc_id", *[f"aligned.{c}" for c in COUNTS], "n_best", "count_sum", F.col("aligned.groups").alias("groups_sha256")
    )
