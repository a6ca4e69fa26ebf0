"""From raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept and hands on a table
with the same columns; the last adds the tokens. Between stages the documents
are written to the shared work folder, so a lost executor repeats little.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm import line_spread, mixing, near_duplicates, rule_ensemble, token_tables
from reachlens.sources.tables import read_table, saved


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts; it is fitted on the labels of these documents."""
    ensemble = rule_ensemble.fit_quality(docs, read_table(spark, tables_dir, "labels"))
    return rule_ensemble.score_quality(docs, ensemble).where("predicted = 1").select(*docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that many sites share; copies of whole documents are left to the stage for near duplicates."""
    cleaned = line_spread.remove_boilerplate(docs, copy_share=0.5)
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates; ids may be null or repeated."""
    return near_duplicates.one_of_each_class(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents drawn to the target mix, each at most once."""
    return mixing.mix_corpus(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with ``token_ids`` and ``n_tokens``."""
    return token_tables.tokenize(docs, token_tables.tokenizer_path())


STAGES = [
    ("quality", good_documents),
    ("line_dedup", without_boilerplate),
    ("near_duplicates", one_of_each_group),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), f"pipeline_{name}")
    return docs
