"""Byte-level BPE encoding and decoding of many texts at once.

The distinct words of a batch stand in one long row of symbols. An index maps
each mergeable pair to all its positions there. The active pairs are merged in
ascending rank, each at all its positions in one step, which updates the lists
of the neighbouring pairs. A pair made by a merge always ranks after it, so
every word ends as if it were encoded alone.
"""

from __future__ import annotations

import functools
import heapq
import itertools
import json
import re
from collections import defaultdict

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import SparkSession

#: Distinct words that an encoder remembers before it starts afresh; bounds its memory.
KNOWN_WORDS = 400_000

#: How byte-level BPE splits a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: The same for texts of ASCII characters only, where fixed sets of letters are matched faster.
ASCII_WORDS = re.compile(
    r"'(?:s|t|re|ve|m|ll|d)| ?[A-Za-z]+| ?[0-9]+| ?[^A-Za-z0-9\s]+|\s+(?!\S)|\s+", re.ASCII
)


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary.

    Printable Latin-1 characters stand for themselves; the other bytes take the
    letters from U+0100 on, in order.
    """
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(0x100 + i): b for i, b in enumerate(others)}


class PairMerger:
    """The vocabulary and merges of a tokenizer file, and encoding by them."""

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as fh:
            spec = json.load(fh)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of = {i: bytes(map(letters.__getitem__, token)) for token, i in vocab.items()}
        self.bytes_of |= {i: token.encode() for token, i in self.special.items()}
        self.byte_ids = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.byte_ids[byte] = vocab[letter]
        merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.left = np.array([vocab[a] for a, _ in merges])
        self.right = np.array([vocab[b] for _, b in merges])
        self.result = np.array([vocab[a + b] for a, b in merges])
        pairs = self.left << 32 | self.right
        self.by_pair = np.argsort(pairs)
        self.pairs = pairs[self.by_pair]
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair, or -1."""
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pairs, self.by_pair[at], -1)

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words in a row, and where each word begins there (with the end)."""
        special = {k: self.special[w] for k, w in enumerate(words) if w in self.special}
        coded = [b"-" if k in special else w.encode("utf-8", "surrogatepass") for k, w in enumerate(words)]
        begins = np.concatenate([[0], np.cumsum([len(w) for w in coded])]).astype(np.int64)
        symbols = self.byte_ids[np.frombuffer(b"".join(coded), np.uint8)]
        symbols[begins[list(special)]] = list(special.values())
        n = len(symbols)
        following, previous = np.arange(1, n + 1), np.arange(-1, n - 1)
        following[begins[1:][begins[1:] > 0] - 1] = -1
        previous[begins[:-1][begins[:-1] < n]] = -1

        index: dict[int, list[np.ndarray]] = {}
        active: list[int] = []

        def add(positions: np.ndarray, ranks: np.ndarray) -> None:
            known = ranks >= 0
            positions, ranks = positions[known], ranks[known]
            if not len(ranks):
                return
            order = np.argsort(ranks, kind="stable")
            positions, ranks = positions[order], ranks[order]
            cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
            for rank, own in zip(ranks[np.concatenate([[0], cuts])].tolist(), np.split(positions, cuts)):
                if rank not in index:
                    index[rank] = []
                    heapq.heappush(active, rank)
                index[rank].append(own)

        first = np.flatnonzero(following >= 0)
        add(first, self._ranks(symbols[first], symbols[first + 1]))
        while active:
            rank = heapq.heappop(active)
            a, b, merged = self.left[rank], self.right[rank], self.result[rank]
            at = np.sort(np.concatenate(index.pop(rank)))
            at = at[np.append(True, at[1:] != at[:-1])]
            after = following[at]
            fits = (symbols[at] == a) & (after >= 0) & (symbols[after] == b)
            at, after = at[fits], after[fits]
            if a == b and len(at) > 1:  # of overlapping pairs, every other one from the left
                chained = np.concatenate([[False], at[1:] == after[:-1]])
                runs = np.maximum.accumulate(np.where(chained, 0, np.arange(len(at))))
                alternate = (np.arange(len(at)) - runs) % 2 == 0
                at, after = at[alternate], after[alternate]
            if not len(at):
                continue
            beyond = following[after]
            symbols[at], symbols[after], following[at] = merged, -1, beyond
            inner = beyond >= 0
            previous[beyond[inner]] = at[inner]
            before = previous[at]
            outer = before >= 0
            lefts, rights = before[outer], at[inner]
            add(
                np.concatenate([lefts, rights]),
                self._ranks(
                    np.concatenate([symbols[lefts], symbols[rights]]),
                    np.concatenate([symbols[at[outer]], symbols[beyond[inner]]]),
                ),
            )
        alive = symbols >= 0
        return symbols[alive].astype(np.int32), np.concatenate([[0], np.cumsum(alive)])[begins]

    def words(self, text: str) -> list[str]:
        """The words of a text, with special tokens as words of their own."""
        find = (ASCII_WORDS if text.isascii() else WORDS).findall
        if not any(token in text for token in self.special):
            return find(text)
        return [w for part in self.split.split(text) for w in ([part] if part in self.special else find(part))]

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids; bytes that aren't UTF-8 become U+FFFD."""
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


class Encoder:
    """Encodes texts with a merger, each distinct word once."""

    def __init__(self, merger: PairMerger) -> None:
        self.merger = merger
        self._forget()

    def _forget(self) -> None:
        self.numbers: defaultdict[str, int] = defaultdict(lambda: len(self.numbers))
        self.ids, self.begins = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text."""
        if len(self.numbers) > KNOWN_WORDS:
            self._forget()
        number = self.numbers.__getitem__
        worded = [np.array(list(map(number, self.merger.words(text or ""))), np.int32) for text in texts]
        more, places = self.merger.encode_words(list(itertools.islice(self.numbers, len(self.begins) - 1, None)))
        self.ids = np.concatenate([self.ids, more])
        self.begins = np.concatenate([self.begins, places[1:] + self.begins[-1]])
        lengths, encoded = np.diff(self.begins), []
        for words in worded:
            length = lengths[words]
            ends = np.cumsum(length)
            encoded.append(self.ids[np.repeat(self.begins[words] - ends + length, length) + np.arange(length.sum())])
        return encoded


@functools.lru_cache(maxsize=4)
def merger(file: str) -> PairMerger:
    """The merger of a tokenizer file that Spark has shipped to this worker."""
    return PairMerger(SparkFiles.get(file))


def ship_tokenizer(spark: SparkSession, path: str) -> str:
    """Sends a tokenizer file to all workers, also those that join later; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.replace("\\", "/").rpartition("/")[2]
