"""Carrying a row's own columns through a job without name clashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def packed(df: DataFrame, without: Iterable[str] = ()) -> Column:
    """The columns of ``df``, but for ``without``, as one struct named ``row``.

    A job selects it beside the columns that it derives, so an input column can
    have any name. ``unpacked`` puts the columns back.
    """
    left_out = {c.lower() for c in without}
    return F.struct(*[df[f"`{c}`"].alias(c) for c in df.columns if c.lower() not in left_out]).alias("row")


def unpacked(df: DataFrame, order: list[str], **added: Column) -> DataFrame:
    """``row``'s columns and ``added`` ones, in ``order`` and then as given."""
    places = {name: f"added{i}" for i, name in enumerate(added)}
    made = df.select("row", *[added[name].alias(place) for name, place in places.items()])
    of_row = [f.name for f in made.schema["row"].dataType.fields]
    names = [c for c in order if c in added or c in of_row] + [c for c in added if c not in order]
    return made.select(*[F.col(places[c]).alias(c) if c in added else F.col("row")[c].alias(c) for c in names])
