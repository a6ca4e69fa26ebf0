"""Tables that jobs keep by name for each other, in databases of Spark's catalog.

A store is a database. Every write makes a new table in the warehouse and, once
that is complete, points the view of the wanted name to it. Readers so never
see a half-written table, a failed write leaves the earlier rows in place, and
no files are removed; tables that no view needs can be dropped at any time.

Deliveries that arrive bit by bit are kept in tables with one partition for
all that are written together. A partition appears whole or not at all, so a
delivery that has rows has been landed, whichever job or stream did it.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: The store that jobs use unless they are given another one.
STORE = "reachlens"
#: The partition column of tables of deliveries.
WRITE = "written_together"


def _quoted(*names: str) -> str:
    return ".".join(f"`{name.replace('`', '``')}`" for name in names)


def _with_database(spark: SparkSession, store: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quoted(store)}")


def new_store(purpose: str = "run") -> str:
    """The name of a store that no other job uses."""
    return f"reachlens_{purpose}_{uuid.uuid4().hex}"


def table_names(spark: SparkSession, store: str) -> list[str]:
    """Names of the tables that have been written completely."""
    if not spark.catalog.databaseExists(store):
        return []
    return sorted(r["viewName"] for r in spark.sql(f"SHOW VIEWS IN {_quoted(store)}").collect() if not r["isTemporary"])


def table_exists(spark: SparkSession, store: str, name: str) -> bool:
    return name in table_names(spark, store)


def read_table(spark: SparkSession, store: str, name: str) -> DataFrame:
    if not table_exists(spark, store, name):
        raise FileNotFoundError(f"no table {name} in store {store}")
    return spark.table(_quoted(store, name))


def publish(spark: SparkSession, store: str, name: str, query: str, **properties: str) -> DataFrame:
    """Make the rows of ``query`` over stored tables the table ``name``; ``properties`` are kept with it."""
    about = ", ".join(f"'{key}' = '{value}'" for key, value in properties.items())
    about = f" TBLPROPERTIES ({about})" if about else ""
    spark.sql(f"CREATE OR REPLACE VIEW {_quoted(store, name)}{about} AS {query}")
    return spark.table(_quoted(store, name))


def store_rows(spark: SparkSession, df: DataFrame, store: str, name: str, partition_by: str | None = None) -> str:
    """Write ``df`` as new files for table ``name``; returns what queries call them until they are published."""
    _with_database(spark, store)
    version = _quoted(store, f"{name}_{uuid.uuid4().hex}")
    writer = df.write.format("parquet")
    (writer.partitionBy(partition_by) if partition_by else writer).saveAsTable(version)
    return version


def write_table(spark: SparkSession, df: DataFrame, store: str, name: str, **properties: str) -> DataFrame:
    """Keep ``df`` as table ``name``, in place of an earlier one; returns it as read back."""
    return publish(spark, store, name, f"SELECT * FROM {store_rows(spark, df, store, name)}", **properties)


def table_property(spark: SparkSession, store: str, name: str, key: str) -> str | None:
    """What ``write_table`` was given as ``key`` for this table."""
    if not table_exists(spark, store, name):
        return None
    found = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {_quoted(store, name)}").collect()}
    return found.get(key)


class Deliveries:
    """A table of deliveries, told apart by the column ``key``; those written together share a partition."""

    def __init__(self, spark: SparkSession, store: str, name: str, schema: T.StructType, key: str = "batch_id") -> None:
        self.spark, self.key, self.columns = spark, key, schema.names
        self.name = _quoted(store, name)
        _with_database(spark, store)
        if not spark.catalog.tableExists(self.name):
            empty = spark.createDataFrame([], schema).withColumn(WRITE, F.lit("")).write.format("parquet").partitionBy(WRITE)
            # Only the partitions that a write holds are put in place, each as a whole.
            empty.option("partitionOverwriteMode", "dynamic").saveAsTable(self.name)

    def rows(self) -> DataFrame:
        self.spark.catalog.refreshTable(self.name)  # a stream writes in a session of its own
        return self.spark.table(self.name).select(*self.columns)

    def landed(self, keys: list | None = None) -> set:
        """The deliveries that are there, of ``keys`` or all."""
        found = self.rows().select(self.key)
        found = found if keys is None else found.where(F.col(self.key).isin(keys))
        return {r[0] for r in found.distinct().collect()}

    def put(self, rows: DataFrame, keys: list) -> None:
        """Write the whole deliveries ``keys``, none of which is there yet.

        The same deliveries always get the same partition, so what a stopped write left is replaced.
        """
        write = hashlib.sha256("\n".join(sorted(map(str, keys))).encode()).hexdigest()
        rows.withColumn(WRITE, F.lit(write)).select(*self.spark.table(self.name).columns).write.insertInto(self.name, overwrite=True)

    def add(self, rows: DataFrame, keys: list | None = None) -> None:
        """Write the deliveries in ``rows`` that aren't there yet; the others are left as they are.

        ``keys`` are these deliveries, if they are known already.
        Small deliveries are put together in few files.
        """
        keys = [r[0] for r in rows.select(self.key).distinct().collect()] if keys is None else keys
        known = self.landed(keys)
        if len(known) < len(keys):
            new = rows.where(~F.col(self.key).isin(list(known))) if known else rows
            self.put(new.hint("rebalance"), [key for key in keys if key not in known])
