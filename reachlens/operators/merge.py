"""Keeping each post at its latest delivered version."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reachlens.schema import POST_COLUMNS


def latest_versions(posts: DataFrame, key: str = "post_id", order: tuple[str, ...] = ("loaded_at", "batch_id")) -> DataFrame:
    """One row per ``key``: the whole row with the greatest (loaded_at, batch_id).

    ``max_by`` over a struct is merged map-side, so a post delivered many
    times is reduced before the shuffle. Spark sorts the rows by key for it, as
    a struct has no place in a hash aggregate.
    Nulls of the latest row are kept, never filled from older versions.
    """
    cols = [c for c in posts.columns if c != key]
    latest = posts.groupBy(key).agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*[F.col(c) for c in order])).alias("_row")
    )
    return latest.select(key, *[F.col(f"_row.{c}").alias(c) for c in cols]).select(*posts.columns)


def merge_batch(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-posts table after upserting one delivered batch; re-applying it changes nothing."""
    both = batch.select(*POST_COLUMNS)
    if current is not None:
        both = both.unionByName(current.select(*POST_COLUMNS))
    return latest_versions(both)
