"""Joining per-segment statistics back onto posts without shuffling the posts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

from reachlens.operators.quantiles import BROADCAST_MAX_ROWS, small_lookup


def bounded_lookup(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` as a broadcast table if it has at most ``max_rows`` rows, else unchanged.

    Per-segment statistics have one row per segment, which is small but not
    bounded by construction; the check runs the (already aggregated) table
    once and falls back to an ordinary shuffle join when it is too large.
    """
    rows = df.limit(max_rows + 1).collect()
    if len(rows) <= max_rows:
        return small_lookup(df.sparkSession, rows, df.schema)
    return df


def one_row(df: DataFrame) -> dict:
    """The single row of an aggregate without grouping (fitted statistics) as a dict."""
    rows = df.limit(2).collect()
    if len(rows) > 1:
        raise ValueError("expected a one-row aggregate")
    return rows[0].asDict() if rows else {c: None for c in df.columns}


def side_by_side(*frames: DataFrame) -> DataFrame:
    """One row holding the columns of several one-row reports, built from their collected rows."""
    fields, values = [], []
    for df in frames:
        fields += df.schema.fields
        row = one_row(df)
        values += [row[f.name] for f in df.schema.fields]
    return frames[0].sparkSession.createDataFrame([tuple(values)], T.StructType(fields))
