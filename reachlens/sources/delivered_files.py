"""Turning the bytes of delivered files into typed rows, whatever their format.

Each file is read in one worker into rows of text, in which the columns are
found by their headers; Spark then gives the columns their types.
"""

from __future__ import annotations

import csv
import io
import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.sources.workbooks import sheet_rows

_NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"
_TIME = r"^\s*\d{4}-\d{1,2}-\d{1,2}([ T]\d{1,2}:\d{2}(:\d{2}(\.\d+)?)?)?\s*$"
#: Files that a worker gets at once.
FILES_AT_ONCE = 16


def _csv_rows(content: bytes) -> list[list[str | None]]:
    csv.field_size_limit(sys.maxsize)
    rows = [row for row in csv.reader(io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True) if row]
    if any(len(row) != len(rows[0]) for row in rows):
        raise ValueError("a line has too few or too many fields")
    return rows


def _parquet_rows(content: bytes) -> list[list[str | None]]:
    table = pq.read_table(pa.BufferReader(content))
    columns = [[None if v is None else str(v) for v in column.to_pylist()] for column in table.columns]
    return [table.column_names, *map(list, zip(*columns))]


def file_columns(content: bytes | None, file_format: str, sheet: str | None, headers: list[str]) -> list[list[str | None]]:
    """The values below each of ``headers`` as text; an error tells why a file can't be read."""
    if content is None:
        raise ValueError("there is no content")
    if file_format == "xlsx":
        rows = sheet_rows(content, sheet)
    elif file_format == "csv":
        rows = _csv_rows(content)
    elif file_format == "parquet":
        rows = _parquet_rows(content)
    else:
        raise ValueError(f"unknown format {file_format}")
    found = {name: i for i, name in reversed(list(enumerate(rows[0] if rows else [])))}
    missing = [name for name in headers if name not in found]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    filled = [row for row in rows[1:] if any(v is not None for v in row)]
    return [[row[found[name]] if found[name] < len(row) else None for row in filled] for name in headers]


def text_rows(files: DataFrame, headers: list[str]) -> DataFrame:
    """The rows of all ``files`` (id, file_format, sheet_name, content) as ``id`` and ``values``, in the order of ``headers``.

    A file that can't be read has one row, with ``error``.
    """
    schema = T.StructType([files.schema["id"], T.StructField("error", T.StringType()), T.StructField("values", T.ArrayType(T.StringType()))])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id")
            for i, file in enumerate(batch.to_pylist()):
                try:
                    columns = file_columns(file["content"], file["file_format"], file["sheet_name"], headers)
                    values, error = list(zip(*columns)), None
                except Exception as unreadable:  # files come from outside and can be broken in any way
                    values, error = [None], f"{type(unreadable).__name__}: {unreadable}"
                own = pa.array([ids[i].as_py()] * len(values), ids.type)
                yield pa.RecordBatch.from_arrays(
                    [own, pa.array([error] * len(values), pa.string()), pa.array(values, pa.list_(pa.string()))], names=schema.names
                )

    return files.select("id", "file_format", "sheet_name", "content").mapInArrow(read, schema)


def typed(text: Column, kind: T.DataType) -> Column:
    """``text`` as a value of ``kind``; null if it isn't written like one."""
    if isinstance(kind, T.StringType):
        return text
    if isinstance(kind, T.TimestampNTZType):
        return F.when(text.rlike(_TIME), F.trim(text).try_cast(kind))
    number = F.when(text.rlike(_NUMBER), F.trim(text))
    # Whole numbers can be written as 12.0 or 1.2E1.
    return F.coalesce(number.try_cast(kind), number.try_cast("double").try_cast(kind))


def read_workbooks(spark: SparkSession, paths: list[str], sheet: str | None, schema: T.StructType) -> DataFrame:
    """The rows of Excel files, headed by the names of ``schema``; a file that can't be read is an error."""
    files = spark.read.format("binaryFile").load(paths).select(
        F.col("path").alias("id"), F.lit("xlsx").alias("file_format"), F.lit(sheet).cast("string").alias("sheet_name"), "content"
    )
    rows = text_rows(files, schema.names)
    failed = F.raise_error(F.concat("id", F.lit(": "), "error"))
    values = F.when(F.col("error").isNotNull(), failed.cast("array<string>")).otherwise(F.col("values"))
    rows = rows.select(values.alias("values"))
    return rows.select(*[typed(F.get("values", F.lit(i)), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)])
