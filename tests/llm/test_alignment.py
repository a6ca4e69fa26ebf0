"""Aligned tokens against a direct comparison of the byte ranges of all tokens of a text."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from reachlens.llm import alignment
from reachlens.llm.byte_pairs import byte_letters

PATHS = [os.path.join(os.environ["TOKENIZER_DIR"], f) for f in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
#: Made-up pieces of texts: white space of all kinds, special tokens as plain text, a sign that one tokenizer changes.
PIECES = [*" \t\n\r\x00\x1c\x85　 ab.é漢😀'<>", "  ", "<s>", "<unk>", "<|endoftext|>", "<0x41>", " the", "'s", " alignment", " größte"]


@pytest.fixture(scope="module")
def expected():
    """Groups and links of one text."""
    a_model, b_model = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_model.encode_special_tokens = True
    letters, names = byte_letters(), {i: t for t, i in a_model.get_vocab().items()}

    def b_bytes(i):
        piece = b_model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if b_model.is_byte(i) else piece.replace("▁", " ").encode()

    def ranges(ids, to_bytes):
        end, out = 0, []
        for i in ids:
            out.append((i, end, end + len(to_bytes(i))))
            end = out[-1][2]
        return out, b"".join(map(to_bytes, ids))

    def align(text):
        if not text:
            return [], []
        a, a_text = ranges(a_model.encode(" " + text, add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in names[i]))
        b, b_text = ranges(b_model.encode(text), b_bytes)
        if not a_text == b_text == (" " + text).encode():
            return [], []
        links = [(i, j) for i, i0, i1 in a for j, j0, j1 in b if i0 < j1 and j0 < i1]
        ends = [0, *sorted({e for *_, e in a} & {e for *_, e in b})]
        inside = lambda tokens, low, high: ",".join(str(i) for i, begin, _ in tokens if low <= begin < high)
        return [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip(ends, ends[1:])], links

    return align


def _texts():
    rng = random.Random(4)
    return [None, "", " ", "\n", "under▁score here", "a" * 3000, *["".join(rng.choices(PIECES, k=rng.randint(1, 30))) for _ in range(300)]]


@pytest.mark.parametrize("known", [alignment.KNOWN_CHARS, 0])
def test_groups_equal_comparison_of_ranges(monkeypatch, expected, known):
    monkeypatch.setattr(alignment, "KNOWN_CHARS", known)
    aligner, texts = alignment.Aligner(*PATHS), _texts()
    for first in range(0, len(texts), 50):
        for text, got in zip(texts[first:], aligner.align(texts[first : first + 50]).to_pylist()):
            groups, links = expected(text)
            assert got["groups"] == ";".join(groups), text
            assert {(x["a"], x["b"]): x["times"] for x in got["links"]} == Counter(links)
            assert (got["n_groups"], got["n_links"]) == (len(groups), len(links))


@pytest.mark.parametrize("frequent", [alignment.FREQUENT, 20])
def test_links_are_scored_over_all_rows(spark, monkeypatch, expected, frequent):
    monkeypatch.setattr(alignment, "FREQUENT", frequent)
    texts = [*_texts()[:60], "the same text", "the same text"]
    linked = [expected(t)[1] for t in texts]
    counts = Counter(pair for links in linked for pair in set(links))
    highest = {a: max(n for (x, _), n in counts.items() if x == a) for a, _ in counts}
    # Ids are repeated and null, and "place" is a column whose name the job uses itself.
    docs = spark.createDataFrame([(i % 5 or None, t, i) for i, t in enumerate(texts)], "doc_id long, text string, place int").repartition(3)
    got = alignment.score_links(alignment.align_tokens(docs, *PATHS)).collect()
    assert len(got) == len(texts)
    for r in got:
        links = linked[r.place]
        assert (r.text, r.doc_id) == (texts[r.place], r.place % 5 or None)
        assert (r.n_best, r.count_sum) == (sum(counts[p] == highest[p[0]] for p in links), sum(counts[p] for p in links))
    assert alignment.score_links(alignment.align_tokens(docs.limit(0), *PATHS)).count() == 0
