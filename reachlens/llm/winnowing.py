"""Document fingerprints by winnowing.

Every stretch of ``GRAM`` characters is hashed; of every ``WINDOW`` hashes in a
row, the smallest is kept, the rightmost one of equals. Two texts that share a
passage of ``GRAM + WINDOW - 1`` characters therefore share a fingerprint, and
the positions tell where.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.llm.rolling import code_points, rolling_hashes
from reachlens.llm.text_slices import list_array, with_text_results

GRAM, WINDOW = 12, 32
#: Texts of fewer than ``SHORT`` characters have fingerprints of this kind too, and only these if they are
#: shorter than a passage. Their hashes are odd and the others even, so that likeness compares one kind only.
SHORT, SHORT_GRAM, SHORT_WINDOW = 128, 3, 3
#: Characters hashed at once; longer texts are taken in overlapping blocks.
BLOCK = 1 << 18

FINGERPRINT = T.StructType(
    [T.StructField("hashes", T.ArrayType(T.LongType())), T.StructField("positions", T.ArrayType(T.IntegerType()))]
)


def _rightmost_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions of each window's smallest hash, the rightmost of equals.

    The position, counted from the right, takes the place of the hashes' lowest
    bits, so that plain minima of ever wider windows settle ties.
    """
    place = np.uint64(2 * BLOCK - 1)
    keys = (hashes & ~place) | (place - np.arange(len(hashes), dtype=np.uint64))
    width = 1
    while width < window:
        step = min(width, window - width)
        keys = np.minimum(keys[:-step], keys[step:])
        width += step
    return (place - (keys[np.append(True, keys[1:] != keys[:-1])] & place)).astype(np.int64)


def _selected(points: np.ndarray, gram: int, window: int, is_short: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of stretches of ``gram`` characters that are smallest in a window, and their positions."""
    gram = min(gram, len(points))
    count = len(points) - gram + 1
    window = min(window, count)
    found, positions = [], []
    for first in range(0, count - window + 1, BLOCK):
        hashes = rolling_hashes(points[first : first + BLOCK + window + gram - 2], gram)
        at = _rightmost_minima(hashes, window)
        if positions and positions[-1][-1] == at[0] + first:  # selected by the block before, too
            at = at[1:]
        if len(at):
            found.append((hashes[at] & ~np.uint64(1) | np.uint64(is_short)).view(np.int64))
            positions.append((at + first).astype(np.int32))
    return np.concatenate(found), np.concatenate(positions)


def winnow(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Selected hashes and their positions, in order of position.

    A text shorter than a stretch is hashed as a whole; one with fewer stretches
    than a window gives one fingerprint. Null and empty texts have none.
    """
    points = code_points(text or "")
    if not len(points):
        return np.zeros(0, np.int64), np.zeros(0, np.int32)
    if len(points) >= SHORT:
        return _selected(points, GRAM, WINDOW)
    hashes, positions = _selected(points, SHORT_GRAM, SHORT_WINDOW, True)
    if len(points) >= GRAM + WINDOW - 1:
        more, places = _selected(points, GRAM, WINDOW)
        hashes, positions = np.append(hashes, more), np.append(positions, places)
        order = np.argsort(positions, kind="stable")
        hashes, positions = hashes[order], positions[order]
    return hashes, positions


def _fingerprints(texts: list[str | None]) -> pa.Array:
    hashes, positions = zip(*map(winnow, texts))
    return pa.StructArray.from_arrays(
        [list_array(hashes, pa.int64()), list_array(positions, pa.int32())], ["hashes", "positions"]
    )


def add_fingerprints(docs: DataFrame, columns: dict[str, str], keep: list[str] | None = None) -> DataFrame:
    """``docs``, or its columns ``keep``, with fingerprints: ``columns`` maps new columns to text columns.

    Every row is kept. A fingerprint has ``hashes`` and ``positions``, in order
    of position; null and empty texts have none.
    """
    return with_text_results(docs, columns, FINGERPRINT, lambda: _fingerprints, keep)


def _jaccard(a: Column, b: Column) -> Column:
    return F.coalesce(F.try_divide(F.size(F.array_intersect(a, b)), F.size(F.array_union(a, b))), F.lit(0.0))


def likeness(a: Column, b: Column) -> Column:
    """Share of the fingerprints of two texts that both have, from 0 to 1; two empty texts are alike.

    Two short texts are compared by the closer fingerprints that only these have,
    any others by those that all texts of a passage or more have.
    """
    of_short = lambda h: h.bitwiseAND(1) == 1
    a, b = a["hashes"], b["hashes"]
    # A short text has less than two fingerprints for each character.
    short_a, short_b = (F.when(F.size(x) < 2 * SHORT, F.exists(x, of_short)).otherwise(False) for x in (a, b))
    general = lambda x, is_short: F.when(is_short, F.filter(x, lambda h: ~of_short(h))).otherwise(x)
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
        .when(short_a & short_b, _jaccard(F.filter(a, of_short), F.filter(b, of_short)))
        .otherwise(_jaccard(general(a, short_a), general(b, short_b)))
    )


def as_text(fingerprinted: Column) -> Column:
    """The selected hashes in order, in hexadecimal; equal texts have equal ones."""
    return F.array_join(F.transform(fingerprinted["hashes"], F.hex), ",")
