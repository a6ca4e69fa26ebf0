"""Finding credentials in texts, by pattern and by entropy.

Three patterns find labelled secrets, access key ids and long hexadecimal
strings. Beyond them, runs of token characters are scanned with a sliding
window: the counts of the window's characters are updated as it moves, and a
run is reported where the window's Shannon entropy reaches the limit of the
run's character class. What a pattern has found already is cut out of the runs
first, plain words at their ends are set aside, and runs on the allow list are
passed over.

Everything is a Spark SQL expression.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.expressions import let
from reachlens.llm.rows import packed, unpacked
from reachlens.sources.tables import read_table

#: Kinds of spans, in the order in which spans that start together are listed.
KINDS = ["assign", "access", "hex", "entropy"]

#: A name for a secret, a sign, and the value in group 1, in quotes or not.
ASSIGN = (
    r"(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]"
    r"|[Aa][Pp][Ii]_?[Kk][Ee][Yy])[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)"
)
MIN_VALUE = 6
#: Both take the whole run, so a minimum length here drops the short ones and changes no other match.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"

#: Runs of characters that keys and tokens are made of.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
#: Characters in the sliding window.
WINDOW = 20
#: Character classes, tried in this order: pattern of the run and least entropy in bits.
CLASSES = [(r"^[0-9a-fA-F-]+$", 2.9), (r"^[A-Za-z]+$", 3.8), (r"^[A-Za-z0-9]+$", 3.6), (r"", 3.7)]
#: Runs that look random but are no secrets: UUIDs, paths and file names of plain words, and placeholders.
ALLOWED = [
    r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$",
    r"^/?(?:[A-Za-z]+[/_-])++[A-Za-z]*[0-9]{0,4}$",
    r"(?i)example|sample|placeholder|dummy|changeme",
]
#: Plain words before a run, such as the folders of a path, and the same after it, read backwards.
WORDS_BEFORE, WORDS_AFTER = r"^[/_=-]*(?:[A-Z]?[a-z]++[/_=-]++)++", r"^[/_=-]*(?:[a-z]++[A-Z]?[/_=-]++)++"
#: Letters without digits are tested if at least one in this many is a capital after a small letter; names written in one word have fewer.
CASE_CHANGES = 5

_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
_SPAN = "array<struct<start:int,kind:int,end:int>>"
#: Matches in a list, and characters of a run that are taken apart at a time.
_LISTED, _SLICE = 500, 1 << 16


def _matches(text: Column, pattern: str, kind: str, value_group: int = 0, least: int = 0) -> Column:
    """Spans of the leftmost non-overlapping matches, in code points.

    The text's pieces between the matches give the positions. A match whose
    ``value_group`` is shorter than ``least`` is consumed but not reported.
    """
    parts = F.arrays_zip(
        F.split(text, pattern).alias("piece"),
        F.regexp_extract_all(text, F.lit(pattern), 0).alias("match"),
        F.regexp_extract_all(text, F.lit(pattern), value_group).alias("value"),
    )

    def step(acc: Column, part: Column) -> Column:
        start = acc["at"] + F.length(part["piece"])
        end = start + F.coalesce(F.length(part["match"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"))
        found = F.when(F.length(part["value"]) >= least, F.array_append(acc["spans"], span)).otherwise(acc["spans"])
        return F.struct(end.alias("at"), found.alias("spans"))

    none = F.array().cast(_SPAN)
    state = lambda at: F.struct(at.alias("at"), none.alias("spans"))

    def listed(parts: Column) -> Column:
        # Appending copies a list, so matches are listed in short lists, joined at the end.
        lists = F.aggregate(
            F.sequence(F.lit(1), F.size(parts), F.lit(_LISTED)),
            F.array(state(F.lit(0))),
            lambda acc, i: F.array_append(acc, F.aggregate(F.slice(parts, i, _LISTED), state(F.element_at(acc, -1)["at"]), step)),
        )
        return F.flatten(F.transform(lists, lambda x: x["spans"]))

    return F.when(text.rlike(pattern), let(parts, listed)).otherwise(none)


def _bits(count: Column) -> Column:
    """count * log2(count), 0 for none."""
    return F.when(count > 1, count * F.log2(count)).otherwise(0.0)


def random_stretch(run: Column, limit: Column, window: int = WINDOW) -> Column:
    """(start, end) from the first to the last window of ``run`` with ``limit`` bits of entropy or more, or null.

    ``counts`` holds the window's characters by place in the alphabet and
    ``mass`` the sum of count * log2(count); both change only by the character
    that enters and the one that leaves.
    """
    alphabet = F.lit(_ALPHABET)
    entering = F.transform(F.split(run, ""), lambda c: F.instr(alphabet, c))
    leaving = F.concat(F.array_repeat(F.lit(0), window), entering)
    moves = F.filter(
        F.arrays_zip(entering.alias("new"), leaving.alias("old")), lambda m: F.coalesce(m["new"], F.lit(0)) > 0
    )
    start = F.struct(
        F.lit(0).alias("at"),
        F.array_repeat(F.lit(0), len(_ALPHABET)).alias("counts"),
        F.lit(0.0).alias("mass"),
        F.lit(None).cast("int").alias("first"),
        F.lit(None).cast("int").alias("last"),
    )

    def step(acc: Column, move: Column) -> Column:
        new, old = move["new"], move["old"]
        more = F.element_at(acc["counts"], new)
        less = F.when(old > 0, F.element_at(acc["counts"], F.greatest(old, F.lit(1))))
        change = _bits(more + 1) - _bits(more) + F.coalesce(_bits(less - 1) - _bits(less), F.lit(0.0))
        mass = acc["mass"] + F.when(new == old, 0.0).otherwise(change)
        counts = F.transform(
            acc["counts"], lambda c, i: c + F.when(i + 1 == new, 1).otherwise(0) - F.when(i + 1 == old, 1).otherwise(0)
        )
        at = acc["at"] + 1
        hot = (at >= window) & (math.log2(window) - mass / window >= limit)
        return F.struct(
            at.alias("at"),
            counts.alias("counts"),
            mass.alias("mass"),
            F.when(hot & acc["first"].isNull(), at - window).otherwise(acc["first"]).alias("first"),
            F.when(hot, at).otherwise(acc["last"]).alias("last"),
        )

    return F.aggregate(moves, start, step, lambda acc: F.struct(acc["first"].alias("first"), acc["last"].alias("last")))


def _outside(runs: Column, base: Column) -> Column:
    """The parts of ``runs`` between the spans of ``base`` that a window fits in."""

    def parts(run: Column) -> Column:
        near = F.filter(base, lambda b: (b["start"] < run["end"]) & (run["start"] < b["end"]))

        def free(near: Column) -> Column:
            begins = F.array_distinct(F.concat(F.array(run["start"]), F.transform(near, lambda b: b["end"])))
            begins = F.filter(begins, lambda at: ~F.exists(near, lambda b: (b["start"] <= at) & (at < b["end"])))
            until = lambda at: F.array_min(
                F.concat(F.array(run["end"]), F.transform(F.filter(near, lambda b: b["start"] >= at), lambda b: b["start"]))
            )
            return F.transform(begins, lambda at: F.struct(at.alias("start"), run["kind"].alias("kind"), until(at).alias("end")))

        return let(near, free)

    return F.filter(F.flatten(F.transform(runs, parts)), lambda s: s["end"] - s["start"] >= WINDOW)


def _random_part(run: Column) -> Column:
    """(start, end) of the random stretch of one run, or null."""
    before = F.length(F.regexp_extract(run, WORDS_BEFORE, 0))
    after = F.length(F.regexp_extract(F.reverse(run), WORDS_AFTER, 0))

    def scan(core: Column) -> Column:
        text = core["text"]
        changes = F.size(F.split(text, "(?<=[a-z])(?=[A-Z])")) - 1
        suspect = (F.length(text) >= WINDOW) & text.rlike("[A-Za-z]")
        suspect = suspect & (text.rlike("[0-9]") | (changes * CASE_CHANGES >= F.length(text)))
        for pattern in ALLOWED:
            suspect = suspect & ~text.rlike(pattern)
        for pattern in ALLOWED[:-1]:  # placeholders beside a key don't excuse it
            suspect = suspect & ~run.rlike(pattern)
        limit = F.lit(CLASSES[-1][1])
        for pattern, bits in reversed(CLASSES[:-1]):
            limit = F.when(text.rlike(pattern), bits).otherwise(limit)

        def part(at: Column) -> Column:
            # Slices overlap by a window but for one character, so each window is in one of them.
            found = random_stretch(F.substring(text, at + 1, F.lit(_SLICE + WINDOW - 1)), limit)
            return let(found, lambda f: F.struct((at + f["first"]).alias("first"), (at + f["last"]).alias("last")))

        def whole(found: Column) -> Column:
            first = F.array_min(F.transform(found, lambda f: f["first"]))
            last = F.array_max(F.transform(found, lambda f: f["last"]))
            return F.struct((core["at"] + first).alias("first"), (core["at"] + last).alias("last"))

        slices = F.sequence(F.lit(0), F.length(text) - 1, F.lit(_SLICE))
        return F.when(suspect, let(F.transform(slices, part), whole))

    core = F.struct(before.alias("at"), F.substring(run, before + 1, F.length(run) - before - after).alias("text"))
    return let(core, scan)


def _entropy_spans(text: Column, base: Column) -> Column:
    """Spans of random stretches in runs of token characters, outside the spans of ``base``."""
    runs = _outside(_matches(text, CANDIDATE, "entropy", least=WINDOW), base)

    def stretch(span: Column) -> Column:
        found = let(F.substring(text, span["start"] + 1, span["end"] - span["start"]), _random_part)
        return let(
            found,
            lambda f: F.struct(
                (span["start"] + f["first"]).alias("start"), span["kind"].alias("kind"), (span["start"] + f["last"]).alias("end")
            ),
        )

    return F.filter(F.transform(runs, stretch), lambda s: s["start"].isNotNull())


def find_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``base_spans`` and ``entropy_spans``, arrays of (start, kind, end).

    ``kind`` is a place in ``KINDS``; positions count code points and ``end`` is
    exclusive. Entropy spans lie outside the base spans, as those secrets are
    reported already. Null texts count as empty and have no spans; repeated rows
    are all kept.
    """
    own = F.coalesce(F.col(text), F.lit(""))
    base = F.concat(
        _matches(own, ASSIGN, "assign", value_group=1, least=MIN_VALUE),
        _matches(own, ACCESS, "access"),
        _matches(own, HEX, "hex"),
    )
    found = docs.select(packed(docs), own.alias("own"), F.array_sort(base).alias("base"))
    return unpacked(found, docs.columns, base_spans=F.col("base"), entropy_spans=_entropy_spans(F.col("own"), F.col("base")))


def _listed(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in ``documents``: counts by pattern, a digest of the patterns' spans, and all spans."""
    found = find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == KINDS.index(kind))).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        count("assign"),
        count("access"),
        count("hex"),
        F.sha2(_listed(F.col("base_spans")), 256).alias("base_sha256"),
        _listed(F.array_sort(F.concat("base_spans", "entropy_spans"))).alias("spans"),
    )
