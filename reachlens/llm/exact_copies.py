"""Finding documents with the same text, however often one text is repeated.

1. Each task first merges the equal texts of its own rows.
2. What is left is merged by digest. A digest with many rows is dealt to several
   salts, so that no task gets all of its texts.
3. The winners of the salts are merged once more.

Texts are compared in full in each step; the digest only brings them together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm.frequent_keys import is_frequent, join_values
from reachlens.llm.rows import packed, unpacked
from reachlens.sources.tables import read_table, saved

#: Tasks that share the texts of a frequent digest.
SALTS = 64
#: A digest with over one in so many rows is frequent, so there are fewer frequent digests than this.
FREQUENT = 1000

_KEY = ["digest", "check"]


def plain_text(text: Column) -> Column:
    """``text`` with each run of ASCII white space as one space; null counts as empty."""
    # Single spaces, by far the most frequent runs, needn't be replaced.
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " ")


def digest(plain: Column) -> Column:
    return F.sha2(plain, 256)


def _groups(texts: DataFrame, often: DataFrame) -> DataFrame:
    """``keep`` (the smallest id) and ``copies`` of each different text; ``often`` holds the frequent digests."""
    salt = F.when(F.col("often"), F.spark_partition_id() % SALTS + 1).otherwise(0)
    salted = texts.join(F.broadcast(often.withColumn("often", F.lit(True))), "digest", "left").withColumn("salt", salt)
    winners = salted.groupBy(*_KEY, "plain", "salt").agg(F.min("id").alias("keep"), F.count("*").alias("copies"))
    # A text without salts has been merged completely, so it needn't be moved again.
    winners = winners.withColumn("plain", F.when(F.col("salt") > 0, F.col("plain")))
    return winners.groupBy(*_KEY, "plain").agg(F.min("keep").alias("keep"), F.sum("copies").alias("copies"))


def mark_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """The columns of ``docs`` but for the text, with ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they differ in ASCII white space at most, as
    ``plain_text`` puts it. Of equal texts, the row with the smallest id stays:
    ``keep_id`` is its id, and ``kept`` is true for it alone. ``group_size``
    counts the rows with this text, and ``text_sha256`` is the digest of the
    plain text.

    Every row is returned. Null texts count as empty, and empty texts are equal.
    A null id comes after all others. Rows that share an id and a text can't be
    told apart and are kept or dropped together. An empty table gives an empty
    table.
    """
    base = docs.select(packed(docs, [text]), F.col(doc_id).alias("id"), plain_text(F.col(text)).alias("plain"))
    base = base.withColumns({"digest": digest(F.col("plain")), "check": F.xxhash64("plain")})
    rows = saved(base.drop("plain"), "text_digests")
    total = rows.count()
    often = rows.groupBy("digest").count().where(is_frequent("count", total, FREQUENT)).select("digest")
    groups = saved(_groups(base.drop("row"), often).where("copies > 1").drop("plain"), "equal_texts")
    found = join_values(rows, groups, _KEY, "copies", total, FREQUENT)
    keep = F.when(F.col("copies").isNull(), F.col("id")).otherwise(F.col("keep"))
    return unpacked(
        found,
        docs.columns,
        keep_id=keep,
        group_size=F.coalesce("copies", F.lit(1)).cast("long"),
        kept=keep.eqNullSafe(F.col("id")),
        text_sha256=F.col("digest"),
    )


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which rows of ``documents`` have the same text, and which of them stays."""
    return mark_copies(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
