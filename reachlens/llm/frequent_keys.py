"""Joining a value for each key to rows, when a few keys may hold most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_frequent(count: Column | str, total: int, most: int) -> Column:
    """Whether ``count`` of ``total`` rows is so many that fewer than ``most`` keys can have it."""
    return F.col(count) * most > total if isinstance(count, str) else count * most > total


def join_values(rows: DataFrame, values: DataFrame, key: list[str], count: str, total: int, most: int) -> DataFrame:
    """``rows`` with the columns of ``values``, null where a key has none.

    ``values`` has one row per key, with the number of its ``rows`` as
    ``count``; ``total`` is the number of all rows. Frequent keys, fewer than
    ``most``, are broadcast, so that their rows aren't moved. Each other key has
    few rows, and a shuffle joins these. Keys are not null.
    """
    often = F.broadcast(values.where(is_frequent(count, total, most)))
    others = rows.join(F.broadcast(often.select(*key)), key, "left_anti")
    return rows.join(often, key).unionByName(others.join(values.where(~is_frequent(count, total, most)), key, "left"))
