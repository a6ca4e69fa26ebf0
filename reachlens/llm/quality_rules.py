"""Dropping low-quality documents by limits that adapt to language and source.

Per document, text statistics are counted once. Quantile sketches of them, one
per language and source, merge map-side. Each group's limit follows from its
own quartiles; if it has few documents, the quartiles of its language, from a
merged sketch, have a part that grows as the documents get fewer. Documents are then joined to their group's limits.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.rows import packed, unpacked
from reachlens.sources.tables import read_table, saved

_WORD = re.compile(r"[^\x20\x09-\x0D]+")
_SYMBOLS = "#*$%&|<>"

#: Fewest words of a document, and the largest percentage of its words in repeated three-word windows.
MIN_WORDS, MAX_REPEATED = 50, 50
#: Rates that are limited, with the slack that even the most uniform group is allowed above its upper quartile.
RATES = {"symbols": 0.1, "dup_lines": 0.4, "repeats": 0.35, "word_chars": 2.0}
#: Interquartile ranges above the upper quartile at which the limit lies.
SPREADS = 4.0
#: Documents from which on a group's limits are all its own.
OWN_LIMITS = 200

COUNTS = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS``; n_lines are lines with a word."""
    words = _WORD.findall(text or "")
    if not words:
        return (0,) * 6
    windows = list(zip(words, words[1:], words[2:]))
    repeated = 0
    if len(set(windows)) < len(windows):
        often, until = Counter(windows), 0
        for at, window in enumerate(windows):
            if often[window] > 1:
                repeated += at + 3 - max(at, until)
                until = at + 3
    lines = [line for line in text.split("\n") if _WORD.search(line)]
    symbols = sum(map(text.count, _SYMBOLS))
    return len(words), sum(map(len, words)), symbols, len(lines), len(lines) - len(set(lines)), repeated


@F.pandas_udf(T.StructType([T.StructField(c, T.LongType()) for c in COUNTS]))
def text_counts(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([count_text(t) for t in texts], columns=COUNTS, dtype="int64")


def _rates() -> dict[str, Column]:
    per = lambda a, b: F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)).cast("double")
    return {
        "symbols": per("n_symbols", "n_words"),
        "dup_lines": per("n_dup_lines", "n_lines"),
        "repeats": per("n_repeat_words", "n_words"),
        "word_chars": per("word_chars", "n_words"),
    }


def adaptive_limits(counted: DataFrame) -> DataFrame:
    """Limits of each rate by ``of_lang`` and ``of_source``, from sketches of all documents with enough words."""
    enough = counted.where(F.col("n_words") >= MIN_WORDS)
    by_source = saved(
        enough.groupBy("of_lang", "of_source").agg(
            F.count("*").alias("docs"), *[F.kll_sketch_agg_double(rate).alias(name) for name, rate in _rates().items()]
        ),
        "quality_sketches",
    )
    by_lang = by_source.groupBy("of_lang").agg(*[F.kll_merge_agg_double(name).alias(f"{name}_all") for name in RATES])

    def limit(name: str, slack: float) -> Column:
        own = F.least(F.col("docs") / OWN_LIMITS, F.lit(1.0))

        def quantile(q: float) -> Column:
            of_group, of_lang = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for c in (name, f"{name}_all"))
            return own * of_group + (1 - own) * of_lang

        return (quantile(0.75) + SPREADS * (quantile(0.75) - quantile(0.25)) + slack).alias(f"max_{name}")

    return by_source.join(by_lang, "of_lang").select(
        "of_lang", "of_source", *[limit(name, slack) for name, slack in RATES.items()]
    )


def judge_quality(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source") -> DataFrame:
    """The columns of ``docs`` but for the text, with the counts of ``COUNTS``, ``base_failed`` and ``kept``.

    ``base_failed`` marks texts that are too short or repeat themselves. The
    others are kept unless one of their rates lies above their group's limit.

    Null texts count as empty and fail. A null language or source is a group of
    its own. Rows are never dropped here.
    """
    group = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    counted = saved(
        docs.select(packed(docs, [text]), group(lang).alias("of_lang"), group(source).alias("of_source"), text_counts(text).alias("c"))
        .select("row", "of_lang", "of_source", "c.*"),
        "quality_counts",
    )
    joined = counted.join(adaptive_limits(counted), ["of_lang", "of_source"], "left")
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * MAX_REPEATED)
    within = F.lit(True)
    for name, rate in _rates().items():
        within = within & (rate <= F.coalesce(F.col(f"max_{name}"), F.lit(float("inf"))))
    return unpacked(
        joined, docs.columns, **{c: F.col(c) for c in COUNTS}, base_failed=failed, kept=~failed & within
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every row of ``documents``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    return judge_quality(docs).drop("lang", "source", "n_lines")
