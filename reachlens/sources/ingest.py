"""Landing delivered post export files as the train or test raw table.

The manifest (``load_batches``) lists every delivered file with its format.
Files are read in chunks with the declared schema, one Spark read per format, so
thousands of small files become one job. What one job reads becomes a partition
of a table that belongs to just this list of files. Once all have landed, the raw
table is pointed to it, so readers never see part of a load. A load that was
stopped goes on with the files that have no rows there yet, and a complete one
run again has nothing left to do.

The manifest is streamed to the driver with ``toLocalIterator``, so the driver
holds a chunk of file names at a time, never the whole manifest.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.schema import POSTS
from reachlens.sources.delivered_files import read_workbooks
from reachlens.sources.named_tables import Deliveries, publish

# Reads one delivered file group: (spark, paths, sheet name or None, schema) -> DataFrame.
Reader = Callable[[SparkSession, list[str], "str | None", T.StructType], DataFrame]

CSV_OPTIONS = {
    "header": "true",
    "enforceSchema": "false",
    "mode": "FAILFAST",
    "multiLine": "true",
    "escape": '"',
    "nullValue": "\\N",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
}

def read_csv(spark: SparkSession, paths: list[str], sheet: str | None, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).options(**CSV_OPTIONS).csv(paths)


def read_parquet(spark: SparkSession, paths: list[str], sheet: str | None, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths)


DEFAULT_READERS: dict[str, Reader] = {"csv": read_csv, "parquet": read_parquet, "xlsx": read_workbooks}


def _chunks(rows: Iterable, size: int) -> Iterator[list]:
    rows = iter(rows)
    while chunk := list(islice(rows, size)):
        yield chunk


def ingest_exports(
    spark: SparkSession,
    manifest: DataFrame,
    exports_root: str,
    source: str,
    store: str,
    name: str,
    readers: dict[str, Reader] | None = None,
    files_per_chunk: int = 500,
    schema: T.StructType = POSTS,
) -> DataFrame:
    """Land every file the manifest lists for ``source`` ('train' or 'test') as table ``name`` of ``store``.

    Rows are landed unchanged (no cleaning, no dedupe). A listed file that is
    missing or unreadable fails the load, and the table stays as it was. Each
    file holds the rows of its own ``batch_id``. Returns the landed table.
    """
    readers = {**DEFAULT_READERS, **(readers or {})}
    listed = manifest.where(F.col("data_source") == source).select("batch_id", "source_file", "file_format", "sheet_name")
    files = listed.agg(F.coalesce(F.sum(F.xxhash64(*listed.columns).cast("decimal(38,0)")), F.lit(0))).first()[0]
    landing = Deliveries(spark, store, f"{name}_of_{int(files) & (1 << 64) - 1:016x}", schema)
    todo = listed.join(landing.rows().select("batch_id").distinct(), "batch_id", "left_anti")
    for rows in _chunks(todo.orderBy("file_format", "sheet_name", "batch_id").toLocalIterator(), files_per_chunk):
        alike: dict[tuple, list] = {}
        for row in rows:
            alike.setdefault((row["file_format"], row["sheet_name"]), []).append(row)
        for (file_format, sheet), files in alike.items():
            if file_format not in readers:
                raise ValueError(f"unknown export format {file_format}")
            paths = [os.path.join(exports_root, file["source_file"]) for file in files]
            landing.put(readers[file_format](spark, paths, sheet, schema), [file["batch_id"] for file in files])
    return publish(spark, store, name, f"SELECT {', '.join(schema.names)} FROM {landing.name}")
