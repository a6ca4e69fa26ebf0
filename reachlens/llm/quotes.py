"""Turning messages with e-mail style quotes into threads without quotes.

Lines that begin with ">" quote earlier messages; more signs mean deeper
quotes. Adjacent lines of one level form a passage. Its lines and sentences are
normalised, hashed and joined to the messages of the conversation that said
them. The least deeply quoted message is the one replied to; replies then form
threads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reachlens.llm.rows import packed, unpacked
from reachlens.sources.tables import saved

_MARKS = r"^\s*((?:>\s*)+)"
_SENTENCE_END = r"(?<=[.!?])\s"

#: Part of a quoted passage, by words, that one earlier message must hold.
MIN_SHARE = 0.5
#: Turns that are searched in one window.
TURN_BLOCK = 1024


def quote_level(line: Column) -> Column:
    """How deeply a line is quoted: the number of ">" signs it begins with."""
    marks = F.regexp_extract(line, _MARKS, 1)
    return F.length(marks) - F.length(F.translate(marks, ">", ""))


def plain_words(line: Column) -> Column:
    """A line without quote signs, in lower case and with single spaces."""
    return F.trim(F.regexp_replace(F.lower(F.regexp_replace(line, _MARKS, "")), r"\s+", " "))


def _with_passages(messages: DataFrame, text: str) -> DataFrame:
    """Adds ``passages``: level, lines and hash of each run of lines of one level."""
    lines = messages.withColumn("lines", F.split(F.col(text), "\n"))
    levels = lines.withColumn("levels", F.transform("lines", quote_level))
    starts = levels.withColumn(
        "starts",
        F.filter(
            F.sequence(F.lit(0), F.size("lines") - 1),
            lambda at: (at == 0) | (F.get("levels", at) != F.get("levels", at - 1)),
        ),
    )

    def passage(start: Column, at: Column) -> Column:
        until = F.coalesce(F.get("starts", at + 1), F.size("lines"))
        own = F.slice("lines", start + 1, until - start)
        return F.struct(F.get("levels", start).alias("level"), own.alias("lines"), F.xxhash64(own).alias("hash"))

    return starts.withColumn("passages", F.transform("starts", passage)).drop("lines", "levels", "starts")


def _units(passages: DataFrame) -> DataFrame:
    """``passages`` with a row per line and per sentence: ``by_line``, ``unit`` (its hash) and ``words``.

    Sentences run across line breaks, so a quote that was wrapped anew keeps them.
    """
    plain = passages.withColumn("plain", F.filter(F.transform("lines", plain_words), lambda x: x != "")).drop("lines")
    part = lambda by_line: lambda x: F.struct(
        F.lit(by_line).alias("by_line"), F.xxhash64(x).alias("unit"), F.size(F.split(x, " ")).alias("words")
    )
    sentences = F.split(F.array_join("plain", " "), _SENTENCE_END)
    return (
        plain.where(F.size("plain") > 0)
        .withColumn("u", F.explode(F.concat(F.transform("plain", part(True)), F.transform(sentences, part(False)))))
        .select("*", "u.*")
        .drop("u", "plain")
    )


def _last_said(said: DataFrame, asked: DataFrame) -> DataFrame:
    """``conv, unit, turn`` of ``asked`` with ``said_in``, the latest earlier turn that has the unit as own text.

    Turns are searched in blocks, which pass on the last turn found, so a
    sentence that a long conversation repeats needs no task of its own.
    """
    said = said.join(asked.select("conv", "unit").distinct(), ["conv", "unit"], "left_semi")
    turns = said.withColumn("said", F.col("turn")).unionByName(asked.withColumn("said", F.lit(None)), allowMissingColumns=True)
    turns = turns.groupBy("conv", "unit", "turn").agg(F.max("said").alias("said"))
    turns = turns.withColumn("block", F.floor(F.col("turn") / TURN_BLOCK))
    before = lambda *keys: Window.partitionBy("conv", "unit", *keys).rowsBetween(Window.unboundedPreceding, -1)
    blocks = turns.groupBy("conv", "unit", "block").agg(F.max("said").alias("last"))
    blocks = blocks.select("conv", "unit", "block", F.max("last").over(before().orderBy("block")).alias("carried"))
    found = turns.withColumn("near", F.max("said").over(before("block").orderBy("turn"))).join(blocks, ["conv", "unit", "block"])
    return found.select("conv", "unit", "turn", F.coalesce("near", "carried").alias("said_in")).dropna()


def _traced_passages(passages: DataFrame) -> DataFrame:
    """Quoted passages found in an earlier message: ``conv, turn, of_text, hash, level, said_in, words``."""
    units = saved(_units(passages), "quoted_units")
    said = units.where("level = 0").select("conv", "unit", "turn").distinct()
    # Repeated rows of a message count once.
    quoted = units.where("level > 0").groupBy("conv", "turn", "of_text", "hash", "level", "by_line", "unit").agg(F.max("words").alias("words"))
    total = quoted.groupBy("conv", "turn", "of_text", "hash", "level", "by_line").agg(F.sum("words").alias("total"))
    traced = quoted.join(_last_said(said, quoted.select("conv", "unit", "turn").distinct()), ["conv", "unit", "turn"])
    held = traced.groupBy("conv", "turn", "of_text", "hash", "level", "by_line", "said_in").agg(F.sum("words").alias("words"))
    enough = held.join(total, ["conv", "turn", "of_text", "hash", "level", "by_line"]).where(F.col("words") >= MIN_SHARE * F.col("total"))
    best = F.max(F.struct("words", "said_in")).alias("best")
    return enough.groupBy("conv", "turn", "of_text", "hash", "level").agg(best).select("*", "best.*").drop("best")


def _roots(replies: DataFrame) -> DataFrame:
    """``conv, turn, parent`` with ``root`` and ``depth``, by doubling the distance each step looks ahead.

    A parent's turn is smaller than its reply's, so there are no cycles.
    """
    reached = replies.select(
        "conv",
        "turn",
        "parent",
        F.coalesce("parent", "turn").alias("root"),
        F.when(F.col("parent").isNull(), 0).otherwise(1).alias("depth"),
    )
    while True:
        reached = saved(reached, "threads")
        ahead = reached.where("depth > 0").select(
            F.col("conv").alias("in_conv"), F.col("turn").alias("at"), F.col("root").alias("next"), F.col("depth").alias("more")
        )
        joined = reached.join(ahead, (F.col("conv") == F.col("in_conv")) & (F.col("root") == F.col("at")), "left")
        if joined.where(F.col("next").isNotNull()).isEmpty():
            return reached
        reached = joined.select(
            "conv",
            "turn",
            "parent",
            F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
        )


def thread_messages(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", text: str = "text"
) -> DataFrame:
    """``messages`` without their quotes, with the place of each in its thread.

    Adds ``parent_turn`` (the message replied to, or null), ``thread`` (the turn
    that began the thread), ``depth`` (replies above it), ``n_quoted`` (lines
    taken out) and ``reply_order``: sorted by conversation and this, the messages
    of a thread stand together and every reply follows what it answers.

    Each line and sentence of a quoted passage is traced to the latest earlier
    message that has it as own text, whatever its line breaks. The passage is a
    quote of the message that holds most of its words, the latest of several, if
    that is at least half of them (``MIN_SHARE``). The least deep quote names the
    parent; of several, the one with most words, then the latest. Lines with ">"
    that quote no earlier message, such as a shell prompt, stay in the text.

    ``turn`` is a whole number. Null texts stay null; messages with a null
    conversation or turn keep their text and begin threads of their own; repeated
    rows are all kept.
    """
    own = messages.select(F.col(conversation).alias("conv"), F.col(turn).alias("turn"), F.col(text).alias("own")).dropna()
    own = _with_passages(own.withColumn("of_text", F.xxhash64("own")), "own")
    passages = own.select("conv", "turn", "of_text", F.inline("passages"))
    traced = saved(_traced_passages(passages), "quotes")
    parents = traced.groupBy("conv", "turn").agg(
        F.min_by("said_in", F.struct("level", -F.col("words"), -F.col("said_in"))).alias("parent")
    )
    # Only turns that quote or are quoted need a walk to their root.
    ends = parents.select("conv", F.col("parent").alias("turn")).distinct()
    begin = ends.join(parents, ["conv", "turn"], "left_anti").withColumn("parent", F.lit(None).cast(parents.schema["parent"].dataType))
    threads = _roots(parents.unionByName(begin)).withColumnsRenamed({"conv": "of_conv", "turn": "of_turn"})
    quotes = traced.groupBy("conv", "turn", "of_text").agg(F.collect_set(F.struct("level", "hash")).alias("quotes"))
    quotes = quotes.withColumnsRenamed({"conv": "in_conv", "turn": "in_turn", "of_text": "in_text"})

    base = messages.select(
        packed(messages, [text]), F.col(conversation).alias("conv"), F.col(turn).alias("at"), F.col(text).alias("own")
    )
    joined = base.join(threads, (F.col("conv") == F.col("of_conv")) & (F.col("at") == F.col("of_turn")), "left").join(
        quotes,
        (F.col("conv") == F.col("in_conv")) & (F.col("at") == F.col("in_turn")) & (F.xxhash64("own") == F.col("in_text")),
        "left",
    )
    is_quote = lambda p: F.coalesce(F.array_contains("quotes", F.struct(p["level"], p["hash"])), F.lit(False))
    kept = _with_passages(joined, "own").withColumn("kept", F.flatten(F.transform(F.filter("passages", lambda p: ~is_quote(p)), lambda p: p["lines"])))
    n_lines = F.aggregate("passages", F.lit(0), lambda n, p: n + F.size(p["lines"]))
    thread = F.coalesce("root", "at")
    return unpacked(
        kept,
        messages.columns,
        **{
            text: F.array_join("kept", "\n"),
            "parent_turn": F.col("parent"),
            "thread": thread,
            "depth": F.coalesce("depth", F.lit(0)),
            "n_quoted": F.coalesce(n_lines - F.size("kept"), F.lit(0)).cast("long"),
            "reply_order": F.struct(thread.alias("thread"), F.col("at").alias("turn")),
        },
    )
