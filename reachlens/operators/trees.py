"""Random forests, one for each group of rows, grown from counts of binned features.

Each feature is cut into at most 32 bins. No split tells apart the rows of a
group that share all their bins, so Spark first counts these cells. A task then
grows some trees of one group from its cells. Their number is bounded by the
bins, not by the rows.

Each tree draws every row a Poisson(1) number of times, so it draws a cell of n
rows Poisson(n) times. The targets of a cell are drawn from two values, which with
their shares have the same mean, variance and skewness and lie in the same range.
For up to two rows these are the rows' own targets.

The trees stay in a table, however many groups there are. Rows are predicted by
their cells: a task gets cells of one group together with the group's trees.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reachlens.operators.quantiles import small_lookup
from reachlens.sources.tables import saved

BINS = 32
#: Trees that one task grows from the cells of a group.
TREES_PER_TASK = 10
#: Tasks that share the cells of a group when these are predicted.
CELL_PARTS = 4
_ROWS_AT_ONCE = 512
_TREE = "tree int, feature array<tinyint>, split array<tinyint>, value array<double>, importances array<double>"


@dataclass
class Forest:
    """Trees of equal depth; node i has the children 2i + 1, for bins up to its ``split``, and 2i + 2."""

    edges: list[np.ndarray]
    feature: np.ndarray
    split: np.ndarray
    value: np.ndarray
    importances: np.ndarray

    def predict(self, columns: list[np.ndarray]) -> np.ndarray:
        """The mean prediction of the trees for rows with these features."""
        return self.predict_bins(np.stack([np.searchsorted(edges, column) for edges, column in zip(self.edges, columns)]))

    def predict_bins(self, bins: np.ndarray) -> np.ndarray:
        trees, inner = self.feature.shape
        first = np.arange(trees)[:, None] * inner
        feature, split = self.feature.ravel(), self.split.ravel()
        found = [np.empty(0)]
        for start in range(0, bins.shape[1], _ROWS_AT_ONCE):
            part = bins[:, start : start + _ROWS_AT_ONCE]
            rows, n = np.arange(part.shape[1]), part.shape[1]
            node = np.zeros((trees, n), dtype=np.int64)
            for _ in range(inner.bit_length()):
                at = first + node
                node = 2 * node + 1 + (part.ravel().take(feature.take(at) * np.int64(n) + rows) > split.take(at))
            found.append(np.take_along_axis(self.value, node - inner, axis=1).mean(axis=0))
        return np.concatenate(found)


class Forests(Mapping):
    """The forests of many groups as a table with a row for each tree; a single one is read when it is asked for.

    The driver has only the groups and the edges of their bins.
    """

    def __init__(self, trees: DataFrame, keys: list[str], edges: list[Row]) -> None:
        self.trees, self.grouped_by = trees, keys
        self.edges = {tuple(r[k] for k in keys): r["edges"] for r in edges}

    def __getitem__(self, group: tuple) -> Forest:
        if group not in self.edges:
            raise KeyError(group)
        own = self.trees
        for key, value in zip(self.grouped_by, group):
            own = own.where(F.col(key) == F.lit(value))
        return _forest(own.toArrow())

    def __iter__(self) -> Iterator[tuple]:
        return iter(self.edges)

    def __len__(self) -> int:
        return len(self.edges)

    def importances(self) -> dict[tuple, np.ndarray]:
        """Each group's ``feature_importances``."""
        found: dict[tuple, list] = {}
        for r in sorted(self.trees.select(*self.grouped_by, "tree", "importances").collect(), key=lambda r: r["tree"]):
            found.setdefault(tuple(r[k] for k in self.grouped_by), []).append(r["importances"])
        return {group: _mean_importances(np.array(trees)) for group, trees in found.items()}


def _forest(table: pa.Table) -> Forest:
    """The forest of the trees in ``table``, all of one group."""
    table = table.sort_by("tree")
    arrays = [table[c].combine_chunks().flatten().to_numpy().reshape(len(table), -1) for c in ("feature", "split", "value", "importances")]
    return Forest([np.array(e, dtype=float) for e in table["edges"][0].as_py()], *arrays)


def bin_edges(rows: DataFrame, keys: list[str], features: list[str], min_rows: int) -> DataFrame:
    """Per group of at least ``min_rows`` rows, their number and the values that part each feature's bins.

    The bins hold about equally many rows; in a group of few rows, each value has its own.
    """
    points = [i / BINS for i in range(BINS + 1)]
    quantiles = [F.percentile_approx(f, points).alias(f"_q{i}") for i, f in enumerate(features)]
    found = rows.groupBy(*keys).agg(F.count("*").alias("n_rows"), *quantiles).where(F.col("n_rows") >= min_rows)

    def parting(q: Column) -> Column:
        values = F.array_distinct(q)
        between = F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values)), lambda a, b: (a + b) / 2)
        return F.when(F.col("n_rows") <= BINS, between).otherwise(F.array_distinct(F.slice(q, 2, BINS - 1)))

    return found.select(*keys, "n_rows", F.array(*[parting(F.col(f"_q{i}")) for i in range(len(features))]).alias("edges"))


def _cell(edges: str, features: list[str]) -> Column:
    """The number of a row's cell, from the edges of its group's bins."""
    bins = [F.size(F.filter(F.col(edges)[i], lambda e: e < F.col(f))) for i, f in enumerate(features)]
    return sum((b.cast("long") * BINS**i for i, b in enumerate(bins)), F.lit(0).cast("long"))


def count_cells(
    rows: DataFrame, edges: DataFrame, keys: list[str], features: list[str], target: str, weight: str | None = None
) -> DataFrame:
    """Per group and cell, the number of rows and what their targets are like; rows of unlike ``weight`` are counted apart."""
    apart = [F.col(weight).alias("weight"), F.col(target).alias("class")] if weight else [F.lit(1.0).alias("weight")]
    binned = rows.join(edges, keys).select(*keys, _cell("edges", features).alias("cell"), *apart, F.col(target).cast("double").alias("y"))
    return binned.groupBy(*keys, "cell", "weight", *(["class"] if weight else [])).agg(
        F.count("*").alias("n"),
        F.avg("y").alias("mean"),
        F.stddev_pop("y").alias("deviation"),
        F.coalesce(F.nanvl(F.skewness("y"), F.lit(0.0)), F.lit(0.0)).alias("skewness"),
    )


def _bins(cell: np.ndarray, features: int) -> np.ndarray:
    return np.stack([cell // BINS**i % BINS for i in range(features)])


def grow_tree(bins: np.ndarray, weight: np.ndarray, total: np.ndarray, max_depth: int, per_node: int, rng) -> dict:
    """The tree that lowers the squared error most at each split, for cells with summed weights and weighted targets.

    Each node chooses among ``per_node`` features drawn for it. For targets 0 and 1 these are the splits of the Gini index.
    """
    n_features, rows = len(bins), np.arange(len(weight))
    feature, split = np.zeros(2**max_depth - 1, dtype=np.int8), np.full(2**max_depth - 1, BINS, dtype=np.int8)
    importances, node = np.zeros(n_features), np.zeros(len(weight), dtype=np.int64)
    least = 1e-12 * (total**2 / weight).sum()  # what rounding alone may seem to gain
    centre = total.sum() / weight.sum() if len(weight) else 0.0
    total = total - centre * weight
    for depth in range(max_depth):
        nodes = 2**depth
        sums = lambda v: np.stack([np.bincount(node * BINS + b, v, nodes * BINS).reshape(nodes, BINS) for b in bins], axis=1).cumsum(axis=2)
        w, s = sums(weight), sums(total)
        rest, s_rest = w[:, :, -1:] - w, s[:, :, -1:] - s
        with np.errstate(divide="ignore", invalid="ignore"):
            gain = s**2 / w + s_rest**2 / rest - (s**2)[:, :, -1:] / w[:, :, -1:]
        gain[(w <= 0) | (rest <= 0)] = 0
        if per_node < n_features:
            gain[rng.random((nodes, n_features)).argsort(axis=1).argsort(axis=1) >= per_node] = 0
        gain = gain.reshape(nodes, -1)
        best = gain.argmax(axis=1)
        most = gain[np.arange(nodes), best]
        useful = most > least
        if not useful.any():
            node <<= max_depth - depth
            break
        level = slice(nodes - 1, 2 * nodes - 1)
        feature[level], split[level] = np.where(useful, best // BINS, 0), np.where(useful, best % BINS, BINS)
        importances += np.bincount(best // BINS, np.where(useful, most, 0), n_features)
        node = 2 * node + (bins[feature[level][node], rows] > split[level][node])
    weights, totals = (np.bincount(node, v, 2**max_depth) for v in (weight, total))
    value = centre + np.divide(totals, weights, out=np.zeros(2**max_depth), where=weights > 0)
    return {"feature": feature, "split": split, "value": value, "importances": importances / (importances.sum() or 1)}


def grow_trees(
    cells: DataFrame, n_features: int, keys: list[str], num_trees: int, max_depth: int, seed: int, per_node: int | None = None
) -> DataFrame:
    """The trees of a forest for each group, from its cells."""
    spark = cells.sparkSession
    blocks = -(-num_trees // TREES_PER_TASK)

    def grow(key: tuple, table: pa.Table) -> pa.Table:
        *group, block = (k.as_py() for k in key)
        table = table.sort_by([(c, "ascending") for c in ("cell", "weight", "mean")])
        cell, weight, n, mean, deviation, skewness = (
            table[c].to_numpy() for c in ("cell", "weight", "n", "mean", "deviation", "skewness")
        )
        bins, root = _bins(cell, n_features), np.sqrt(skewness**2 + 4)
        low, step, share = mean + deviation * (skewness - root) / 2, deviation * root, (1 - skewness / root) / 2
        grown = []
        for tree in range(block, num_trees, blocks):
            rng = np.random.default_rng([seed, tree])
            drawn = rng.poisson(n)
            total = drawn * low + rng.binomial(drawn, share) * step
            hit = drawn > 0
            w = weight[hit]
            found = grow_tree(bins[:, hit], w * drawn[hit], w * total[hit], max_depth, per_node or n_features, rng)
            grown.append({**dict(zip(keys, group)), "tree": tree, **found})
        return pa.Table.from_pylist(grown, schema=kinds)

    schema = ", ".join([*[f"{k} string" for k in keys], _TREE])
    kinds = pa.schema(
        [*[(k, pa.string()) for k in keys], ("tree", pa.int32()), ("feature", pa.list_(pa.int8())), ("split", pa.list_(pa.int8())),
         ("value", pa.list_(pa.float64())), ("importances", pa.list_(pa.float64()))]
    )
    dealt = cells.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    dealt = dealt.repartition(4 * spark.sparkContext.defaultParallelism, *keys, "block")
    return saved(dealt.groupBy(*keys, "block").applyInArrow(grow, schema), "trees")


def save_forests(spark: SparkSession, forests: Mapping[tuple, Forest], keys: list[str], path: str) -> None:
    """Write the forests as a table with a row for each tree."""
    if isinstance(forests, Forests):
        forests.trees.write.parquet(path)
        return
    rows = [
        {**dict(zip(keys, group)), "tree": i, "edges": [list(e) for e in f.edges], "feature": f.feature[i], "split": f.split[i],
         "value": f.value[i], "importances": f.importances[i]}
        for group, f in forests.items()
        for i in range(len(f.feature))
    ]
    spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(path)


def load_forests(spark: SparkSession, keys: list[str], path: str) -> Forests:
    """The forests that ``save_forests`` wrote; an error if one of them can't be read."""
    trees = spark.read.parquet(path)
    whole = F.bit_xor(F.xxhash64("feature", "split", "value", "importances"))  # so that each tree is read once
    return Forests(trees, keys, trees.groupBy(*keys).agg(F.first("edges").alias("edges"), whole).collect())


def feature_importances(forest: Forest) -> np.ndarray:
    """How much each feature lowers the error, on average over the trees; the sum is 1, or 0 without any split."""
    return _mean_importances(forest.importances)


def _mean_importances(trees: np.ndarray) -> np.ndarray:
    mean = trees.mean(axis=0)
    return mean / (mean.sum() or 1)


def prediction(forests: Mapping[tuple, Forest], keys: list[str], features: list[str]) -> Column:
    """The prediction of the forest of a row's group, for a few forests: each task gets them all."""
    few = dict(forests)

    @F.pandas_udf("double")
    def predicted(*columns: pd.Series) -> pd.Series:
        result = np.full(len(columns[0]), np.nan)
        values = [c.to_numpy() for c in columns[len(keys) :]]
        groups = pd.MultiIndex.from_arrays(columns[: len(keys)]).to_frame(index=False, name=list(range(len(keys))))
        for group, rows in groups.groupby(list(range(len(keys)))).indices.items():
            forest = few.get(group if isinstance(group, tuple) else (group,))
            if forest is not None:
                result[rows] = forest.predict([v[rows] for v in values])
        return pd.Series(result)

    return predicted(*keys, *features)


def with_cell_predictions(rows: DataFrame, forests: Forests, cell: str, out: str) -> DataFrame:
    """``rows`` with the prediction of their group's forest for their ``cell``."""
    keys, parts = forests.grouped_by, 4 * rows.sparkSession.sparkContext.defaultParallelism
    schema = T.StructType([*[rows.schema[k] for k in keys], T.StructField(cell, T.LongType()), T.StructField(out, T.DoubleType())])

    def predict(key: tuple, cells: pa.Table, trees: pa.Table) -> pa.Table:
        own, values = np.sort(cells[cell].to_numpy()), np.empty(0)
        if len(own) and len(trees):
            forest = _forest(trees)
            values = forest.predict_bins(_bins(own, len(forest.edges)))
        own = own[: len(values)]
        group = [pa.array([k.as_py()] * len(own), k.type) for k in key[:-1]]
        return pa.table([*group, pa.array(own), pa.array(values)], names=schema.names)

    dealt = lambda df, part: df.withColumn("part", part).repartition(parts, *keys, "part").groupBy(*keys, "part")
    cells = dealt(rows.select(*keys, cell).distinct(), F.col(cell) % CELL_PARTS)
    trees = dealt(forests.trees, F.explode(F.sequence(*[F.lit(i).cast("long") for i in (0, CELL_PARTS - 1)])))
    return rows.join(cells.cogroup(trees).applyInArrow(predict, schema), [*keys, cell])


def with_predictions(rows: DataFrame, forests: Forests, features: list[str], out: str) -> DataFrame:
    """The rows whose group has a forest, with its prediction."""
    schema = T.StructType([*[rows.schema[k] for k in forests.grouped_by], T.StructField("_edges", T.ArrayType(T.ArrayType(T.DoubleType())))])
    edges = small_lookup(rows.sparkSession, [(*group, parts) for group, parts in forests.edges.items()], schema)
    binned = rows.join(edges, forests.grouped_by).withColumn("_cell", _cell("_edges", features)).drop("_edges")
    return with_cell_predictions(binned, forests, "_cell", out).select(*rows.columns, out)


def r_squared(cells: DataFrame, forests: Forests, keys: list[str]) -> dict[tuple, float]:
    """Per group, the R² of its forest over the rows that the cells count; for constant targets 1 if they are met, else 0."""
    scored = with_cell_predictions(cells, forests, "cell", "predicted")
    within = F.sum(F.col("n") * F.col("deviation") ** 2)
    found = scored.groupBy(*keys).agg(
        (F.sum(F.col("n") * (F.col("predicted") - F.col("mean")) ** 2) + within).alias("sse"),
        within.alias("within"), F.sum("n").alias("n"), F.sum(F.col("n") * F.col("mean")).alias("total"),
        F.sum(F.col("n") * F.col("mean") ** 2).alias("squares"), F.min("mean").alias("least"), F.max("mean").alias("most"),
    )
    result = {}
    for r in found.collect():
        sst = 0.0 if r.least == r.most and not r.within else r.within + r.squares - r.total**2 / r.n
        result[tuple(r[k] for k in keys)] = 1.0 - r.sse / sst if sst > 0 else float(r.sse == 0)
    return result


def fit_forests(
    rows: DataFrame,
    keys: list[str],
    features: list[str],
    target: str,
    num_trees: int,
    max_depth: int,
    seed: int,
    min_rows: int = 1,
    weight: str | None = None,
    per_node: int | None = None,
) -> tuple[Forests, DataFrame, dict[tuple, int]]:
    """A forest of ``target`` for each group of at least ``min_rows`` rows; also the groups' cells and sizes.

    With ``weight``, the target is a class, and the weight the same for all rows of a class.
    """
    parts = bin_edges(rows, keys, features, min_rows)
    found = parts.collect()
    edges = small_lookup(rows.sparkSession, found, parts.schema)
    cells = saved(count_cells(rows, edges, keys, features, target, weight), "forest-cells")
    trees = grow_trees(cells, len(features), keys, num_trees, max_depth, seed, per_node)
    forests = Forests(trees.join(edges.drop("n_rows"), keys), keys, found)
    return forests, cells, {tuple(r[k] for k in keys): r.n_rows for r in found}
