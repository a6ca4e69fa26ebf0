"""Token ids of whole tables of documents."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.byte_pairs import Encoder, merger, ship_tokenizer
from reachlens.llm.text_slices import list_array, with_text_results
from reachlens.sources.tables import read_table

TOKENIZER = "byte_bpe_50k.json"


def tokenizer_path(folder: str | None = None) -> str:
    """``TOKENIZER`` in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def tokenize(docs: DataFrame, path: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with ``token_ids`` and ``n_tokens``, added or replaced.

    Null and empty texts have no tokens. Every row is kept.
    """
    file = ship_tokenizer(docs.sparkSession, path)

    def start():
        encoder = Encoder(merger(file))
        return lambda texts: list_array(encoder.encode(texts), pa.int32())

    kept = [c for c in (docs.columns if keep is None else keep) if c.lower() != "n_tokens"]
    tokens = with_text_results(docs, {"token_ids": text}, T.ArrayType(T.IntegerType()), start, kept)
    return tokens.withColumn("n_tokens", F.size("token_ids").cast("long"))


def detokenize(tokens: DataFrame, path: str, ids: str = "token_ids", text: str = "text") -> DataFrame:
    """``tokens`` with the text that its token ids stand for; null ids count as none."""
    file = ship_tokenizer(tokens.sparkSession, path)

    @F.pandas_udf("string")
    def decoded(rows: pd.Series) -> pd.Series:
        decode = merger(file).decode
        return pd.Series(["" if row is None else decode(row) for row in rows], dtype=object)

    return tokens.withColumn(text, decoded(ids))


def token_digests(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Tokens per document of ``documents``, with digests of the ids and of the text decoded from them."""
    path = tokenizer or tokenizer_path()
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return detokenize(tokenize(docs, path, keep=["doc_id"]), path).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join("token_ids", ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )
