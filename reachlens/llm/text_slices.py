"""Applying a Python function to texts in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Bytes of text that a slice holds; a longer text makes a slice of its own.
SLICE_BYTES = 3_000_000


def list_array(arrays: Iterable[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """An Arrow list per numpy array."""
    arrays = list(arrays)
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays), kind))


def _slices(batch: pa.RecordBatch, columns: list[str]) -> Iterator[pa.RecordBatch]:
    sizes = sum(pc.fill_null(pc.binary_length(batch.column(c)), 0).to_numpy(zero_copy_only=False).astype(np.int64) for c in columns)
    ends = np.cumsum(sizes)
    first = 0
    while first < batch.num_rows:
        begin = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def with_text_results(
    df: DataFrame,
    results: dict[str, str],
    kind: T.DataType,
    start: Callable[[], Callable[[list[str | None]], pa.Array]],
    keep: list[str] | None = None,
) -> DataFrame:
    """``df`` with a column of type ``kind`` for each text column in ``results``.

    ``results`` maps new columns to text columns. ``start`` is called once per
    task and returns the function for the texts of a slice. ``keep`` lists the
    columns of ``df`` to return, all by default. New columns replace old ones of
    the same name.
    """
    taken = {c.lower() for c in results}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    texts = list(dict.fromkeys(results.values()))
    # Texts come first under names of their own, so that columns are told apart by place alone.
    source = df.select(*[df[f"`{c}`"].cast("string").alias(f"text{i}") for i, c in enumerate(texts)], *[df[f"`{c}`"] for c in kept])
    schema = T.StructType([*source.schema.fields[len(texts) :], *[T.StructField(c, kind) for c in results]])
    names, places = schema.names, [texts.index(c) for c in results.values()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in _slices(batch, [f"text{i}" for i in range(len(texts))]):
                made = [function(part.column(place).to_pylist()) for place in places]
                yield pa.RecordBatch.from_arrays([*part.columns[len(texts) :], *made], names=names)

    return source.mapInArrow(apply, schema)
