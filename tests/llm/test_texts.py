"""Tokens, fingerprints, secrets, URLs and quotes on small made-up rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reachlens.llm import quotes, secrets, urls, winnowing
from reachlens.llm.byte_pairs import Encoder, PairMerger
from reachlens.llm.rolling import code_points, rolling_hashes
from reachlens.llm.token_tables import detokenize, tokenize, tokenizer_path

SPECIAL = "<|endoftext|>"


def _odd_texts():
    rng = random.Random(8)
    parts = [chr(c) for c in [*range(0x250), 0x2028, 0x3000, 0x1F600, 0x200D, 0x4E2D, 0x661, 0x301, 0x10FFFF]]
    parts += ["'s", "'ll", "aaaa", "   ", SPECIAL, "<|", " the", "hello"] * 20
    return ["".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(800)] + [None, "", "a" * 1001, " " * 50, SPECIAL * 2]


def test_tokens_equal_the_tokenizers_library_and_decode_back(spark):
    texts = _odd_texts()
    library = Tokenizer.from_file(tokenizer_path())
    want = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, n_tokens int")
    tokens = tokenize(docs, tokenizer_path())
    got = {r.doc_id: r for r in detokenize(tokens, tokenizer_path(), text="decoded").collect()}
    for i, text in enumerate(texts):
        assert (got[i].token_ids, got[i].n_tokens, got[i].decoded) == (want[i], len(want[i]), text or "")
    assert tokenize(docs.limit(0), tokenizer_path()).count() == 0


def test_encoder_starts_afresh_when_it_knows_many_words(monkeypatch):
    monkeypatch.setattr("reachlens.llm.byte_pairs.KNOWN_WORDS", 3)
    merger = PairMerger(tokenizer_path())
    encoder = Encoder(merger)
    for text in ["one two three four five", "five six", "one seven"]:
        (ids,) = encoder.encode([text])
        assert merger.decode(ids) == text


def _brute_minima(text):
    points = code_points(text or "")
    if not len(points):
        return []
    kinds = [(winnowing.SHORT_GRAM, winnowing.SHORT_WINDOW)] if len(points) < winnowing.SHORT else []
    if len(points) >= winnowing.GRAM + winnowing.WINDOW - 1:
        kinds.append((winnowing.GRAM, winnowing.WINDOW))
    found = []
    for gram, window in kinds:
        hashes = rolling_hashes(points, min(gram, len(points)))
        window = min(window, len(hashes))
        found += {i + window - 1 - int(np.argmin(hashes[i : i + window][::-1])) for i in range(len(hashes) - window + 1)}
    return sorted(found)


@pytest.mark.parametrize("block", [1 << 18, 64])
def test_winnowing_takes_rightmost_minima(monkeypatch, block):
    monkeypatch.setattr(winnowing, "BLOCK", block)
    rng = random.Random(6)
    texts = ["".join(rng.choices("ab c\u00e9\U0001f600", k=rng.randint(0, 700))) for _ in range(60)]
    for text in [*texts, None, "", "a", "x" * 900, "ab" * 400]:
        hashes, positions = winnowing.winnow(text)
        assert positions.tolist() == _brute_minima(text) and len(hashes) == len(positions)


def test_texts_on_either_side_of_a_length_share_fingerprints():
    rng = random.Random(10)
    text = "".join(rng.choices("abcdefghijklmnop ", k=600))
    for short, long in [(42, 43), (63, 65), (127, 129), (50, 600)]:
        assert np.intersect1d(winnowing.winnow(text[:short])[0], winnowing.winnow(text[:long])[0]).size, (short, long)


def test_two_more_characters_change_little_at_any_length(spark):
    rng = random.Random(11)
    texts = ["".join(rng.choices("abcdefghijklmnop ", k=402)) for _ in range(40)]
    rows = [(n, text[:n], text[: n + 2]) for n in range(30, 401) for text in texts]
    prints = winnowing.add_fingerprints(spark.createDataFrame(rows, "n int, a string, b string"), {"x": "a", "y": "b"})
    means = prints.groupBy("n").agg(F.avg(winnowing.likeness(F.col("x"), F.col("y"))).alias("mean"))
    assert means.where("mean < 0.8").collect() == []


def test_a_shared_passage_shares_a_fingerprint(spark):
    rng = random.Random(7)
    make = lambda n: "".join(rng.choices("abcdefghijklmnop ", k=n))
    passage = make(winnowing.GRAM + winnowing.WINDOW - 1)
    rows = [(make(rng.randint(60, 300)) + passage + make(90), make(rng.randint(60, 300)) + passage + make(80)) for _ in range(40)]
    prints = winnowing.add_fingerprints(spark.createDataFrame(rows, "a string, b string"), {"x": "a", "y": "b"})
    assert prints.where(winnowing.likeness(F.col("x"), F.col("y")) == 0).count() == 0
    same = winnowing.add_fingerprints(spark.createDataFrame([(None, "")], "a string, b string"), {"x": "a", "y": "b"})
    assert same.select(winnowing.likeness(F.col("x"), F.col("y"))).first()[0] == 1.0


# Credentials below are made up for the tests.
SECRET_TEXTS = [
    "password = hunter22x and token: abc",
    "secret:token: abcdefgh",
    "\U0001f600 API_KEY='Zx81.kkk-9' AKIA" + "Q" * 16 + " 0123456789abcdef01234567",
    "key q7Hs9Kd02LmXv4Tz8RbWc3Yp end",
    "id 123e4567-e89b-12d3-a456-426614174000 and thisisaverylongwordwithoutanydigits",
    None,
    "",
    "ab" * 30_000,
    "AKIAAKIA" + "B" * 12 + "passwd==12345",
]


def test_patterns_match_like_a_plain_scan(spark):
    assign = re.compile(r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
    docs = spark.createDataFrame(list(enumerate(SECRET_TEXTS)), "base long, text string")
    got = {r.base: r for r in secrets.find_secrets(docs).collect()}
    for i, text in enumerate(SECRET_TEXTS):
        text = text or ""
        want = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert [tuple(s) for s in got[i].base_spans] == sorted(want)
    random_run = SECRET_TEXTS[3].index("q7Hs")
    assert [s.start for s in got[3].entropy_spans] == [random_run]
    assert not got[4].entropy_spans and not got[7].entropy_spans


def test_random_keys_are_found_beside_words_and_other_secrets(monkeypatch, spark):
    monkeypatch.setattr(secrets, "_SLICE", 7)
    monkeypatch.setattr(secrets, "_LISTED", 2)
    key = "q7Hs9Kd02LmXv4Tz8RbWc3Yp"  # made up for the test, like the others here
    letters = "qHsKdLmXvTzRbWcYpGnJfQwE"
    cases = [
        (f"see /sample/{key} end", [key]),
        (f"see {key}/sample end", [key]),
        ("AKIA" + "Q" * 16 + f"/{key}", [key]),
        (f"{key} password={key} {key}", [key, key]),
        (f"token {letters}", [letters]),
        (f"{key[:12]}EXAMPLE{key[12:]}", []),
        ("getUserAccountInformationFromDatabaseTable", []),
        ("/usr/local/share/python3/siteconfiguration", []),
        ("/files/123e4567-e89b-12d3-a456-426614174000", []),
        (" ".join([key] * 7), [key] * 7),
        ("a/" * 50_000 + "1", []),
    ]
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(cases)], "base long, text string")
    got = {r.base: r for r in secrets.find_secrets(docs).collect()}
    for i, (text, want) in enumerate(cases):
        found = [text[s.start : s.end] for s in got[i].entropy_spans]
        assert len(found) == len(want) and all(len(set(f) & set(w)) > 12 for f, w in zip(found, want)), (text[:80], found)
    assert secrets.find_secrets(docs.union(docs)).count() == 2 * len(cases)
    assert secrets.find_secrets(docs.limit(0)).count() == 0


def test_window_entropy_equals_counting_anew(spark):
    rng = random.Random(9)
    runs = ["".join(rng.choices("abcdef0123456789XYZ+/", k=rng.randint(20, 60))) for _ in range(80)]
    found = spark.createDataFrame([(r,) for r in runs], "run string").select("run", secrets.random_stretch(F.col("run"), F.lit(3.5)).alias("s"))
    for run, stretch in found.collect():
        windows = [run[i : i + secrets.WINDOW] for i in range(len(run) - secrets.WINDOW + 1)]
        bits = [-sum(w.count(c) / len(w) * np.log2(w.count(c) / len(w)) for c in set(w)) for w in windows]
        hot = [i for i, b in enumerate(bits) if b >= 3.5]
        assert tuple(stretch) == ((hot[0], hot[-1] + secrets.WINDOW) if hot else (None, None))


def test_longest_fitting_rule_decides(spark):
    rules = urls.RULES + [("a.org", "/", "block"), (None, "/", "block")]
    samples = [
        "https://EXAMPLE.org/es/1", "http://x.example.org/en/12?q", "http://b.com/fr/", "http://b.com/de/x#y", "http://b.net/de/",
        "http://a.org/x", "http://ba.org/x", "http://org", "no scheme/es/", None, "", "://org/", "http://org?/x", "http://a.org/x",
    ]
    got = urls.judge_urls(
        spark.createDataFrame(list(enumerate(samples)), "short int, url string"),
        spark.createDataFrame(rules, "host string, path string, verdict string"),
    )
    for row in got.collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", row.url or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = [
            (len(h + p), len(h), v, h + p) for h, p, v in rules if h and (host == h or host.endswith("." + h)) and path.startswith(p)
        ]
        best = max(fits, default=(0, 0, "allow", None))
        assert (row.host, row.path, row.verdict, row.rule) == (host, path, best[2], best[3])
    no_rules = spark.createDataFrame([], "host string, path string, verdict string")
    assert got.count() == len(samples) and urls.judge_urls(got.select("url"), no_rules).where("verdict = 'allow'").count() == len(samples)


def _threads(messages):
    return {(r.conv_id, r.turn): (r.text, r.parent_turn, r.thread, r.depth, r.n_quoted) for r in quotes.thread_messages(messages).collect()}


def test_quotes_link_replies_and_disappear(spark):
    # Made-up mail conversation.
    rows = [
        (1, 0, "Shall we meet?\nOn Monday?"),
        (1, 1, "> Shall we  MEET?\nYes."),
        (1, 2, ">> Shall we meet?\n> Yes.\n\nGood."),
        (1, 3, "> unknown words\nHello"),
        (1, 4, "> On Monday?\nNo."),
        (1, 5, None),
        (2, 0, "> Yes.\nOther conversation"),
        (None, None, "> Yes.\nnowhere"),
        (3, 0, "Same words here."),
        (3, 2, "Same words here."),
        (3, 3, "> Same words here.\nReply to the later one"),
        (3, 4, "Run this:\n>>> import os\n> 5 items left"),
        (4, 0, "A long sentence that was\nbroken here. And a second one."),
        (4, 5000, "> A long\n> sentence that was broken here.\n> And a second\n> one.\n\nAgreed"),
        (4, 5001, ""),
    ]
    messages = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, text string, depth string")
    assert _threads(messages) == {
        (1, 0): ("Shall we meet?\nOn Monday?", None, 0, 0, 0),
        (1, 1): ("Yes.", 0, 0, 1, 1),
        (1, 2): ("\nGood.", 1, 0, 2, 2),
        (1, 3): ("> unknown words\nHello", None, 3, 0, 0),
        (1, 4): ("No.", 0, 0, 1, 1),
        (1, 5): (None, None, 5, 0, 0),
        (2, 0): ("> Yes.\nOther conversation", None, 0, 0, 0),
        (None, None): ("> Yes.\nnowhere", None, None, 0, 0),
        (3, 0): ("Same words here.", None, 0, 0, 0),
        (3, 2): ("Same words here.", None, 2, 0, 0),
        (3, 3): ("Reply to the later one", 2, 2, 1, 1),
        (3, 4): ("Run this:\n>>> import os\n> 5 items left", None, 4, 0, 0),
        (4, 0): ("A long sentence that was\nbroken here. And a second one.", None, 0, 0, 0),
        (4, 5000): ("\nAgreed", 0, 0, 1, 4),
        (4, 5001): ("", None, 5001, 0, 0),
    }
    assert _threads(messages.union(messages)) == _threads(messages)
    assert quotes.thread_messages(messages.union(messages)).count() == 2 * len(rows)
    assert quotes.thread_messages(messages.limit(0)).count() == 0


def test_quotes_name_the_latest_message_that_holds_most_of_them(monkeypatch, spark):
    monkeypatch.setattr(quotes, "TURN_BLOCK", 3)
    rng = random.Random(12)
    lines = ["One.", "Two words.", "Here are three.", "Now there are four.", "This one has five words."]
    said, rows, want = {}, [], {}
    for turn in range(80):
        own = rng.sample(lines, rng.randint(1, 3))
        quoted = rng.sample(lines, rng.randint(1, 3))
        found = {}
        for line in quoted:
            holders = [t for t in said if line in said[t]]
            if holders:
                found[max(holders)] = found.get(max(holders), 0) + len(line.split())
        words = sum(len(line.split()) for line in quoted)
        enough = [(n, t) for t, n in found.items() if 2 * n >= words]
        want[turn] = max(enough)[1] if enough else None
        rows.append((1, turn, "\n".join(["> " + q for q in quoted] + own)))
        said[turn] = own
    got = quotes.thread_messages(spark.createDataFrame(rows, "conv_id long, turn long, text string")).orderBy("conv_id", "reply_order").collect()
    assert {r.turn: r.parent_turn for r in got} == want
    seen = set()
    for r in got:
        assert r.parent_turn is None or r.parent_turn in seen
        seen.add(r.turn)
        assert r.text == "\n".join(said[r.turn]) or want[r.turn] is None
