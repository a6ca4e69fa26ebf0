"""Feature preparation as a fit on training posts and a projection on any posts.

Fitting runs two aggregates over the training table: exact medians of the
numeric columns together with the category vocabularies, then the mean and
population deviation of the filled audience age. The fitted state is a handful
of numbers and short value lists, so applying it is a single projection that
Catalyst fuses with the scan.
"""

from __future__ import annotations

import hashlib
import re
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reachlens.functions import features as fx
from reachlens.operators.quantiles import group_quantiles
from reachlens.schema import INTERACTIONS, LOG_LOG, NUMERIC_COLUMNS, ONE_HOT_SOURCES, TEXT_COLUMNS

MISSING_TEXT = "None"


def column_medians(df: DataFrame, columns: list[str]) -> dict[str, float | None]:
    """Exact interpolated median of each column over its non-null values, in one pass."""
    if not columns:
        return {}
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS DOUBLE)" for c in columns)
    long = df.selectExpr(f"stack({len(columns)}, {pairs}) AS (column, value)")
    result = {c: None for c in columns}
    for row in group_quantiles(long, ["column"], "value", {"median": 0.5}).collect():
        result[row["column"]] = row["median"]
    return result


def fill_numeric(medians: dict[str, float | None]) -> dict[str, Column]:
    """Each column as double with its nulls replaced by the given median."""
    return {c: F.coalesce(F.col(c).cast("double"), F.lit(m).cast("double")) for c, m in medians.items()}


def fill_text(columns: list[str]) -> dict[str, Column]:
    return {c: F.coalesce(F.col(c), F.lit(MISSING_TEXT)) for c in columns}


def age_scale(df: DataFrame, age: str = "audience_age") -> tuple[float | None, float]:
    """Mean and population deviation of ``age`` (deviation 1 when it is 0 or undefined)."""
    row = df.agg(F.avg(age).alias("m"), F.stddev_pop(age).alias("s")).first()
    s = row["s"]
    return row["m"], (1.0 if s is None or s == 0 else float(s))


def scaled(age: str | Column, mean: float | None, std: float) -> Column:
    return (fx.col(age).cast("double") - F.lit(mean).cast("double")) / F.lit(std)


def _level_name(prefix: str, value: str) -> str:
    """The indicator column of a value, the same whatever other values occur.

    A capitalised word names itself. Other values add a digest, as their names
    could differ in case or signs only.
    """
    if re.fullmatch("[A-Z][a-z0-9]*", value):
        return f"{prefix}_{value}"
    digest = hashlib.sha256(value.encode()).hexdigest()[:12]
    return f"{prefix}_{re.sub(r'[^0-9A-Za-z]+', '_', value)[:40]}_{digest}"


def vocabularies(df: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Sorted distinct values of each category column; each will be a column of its own."""
    return {c: sorted(r[0] for r in df.select(c).dropna().distinct().collect()) for c in columns}


def one_hot_spec(vocab: dict[str, list[str]]) -> list[tuple[str, str, str]]:
    """(source column, value, output name) per level; names are unique without regard to case."""
    return [(c, v, _level_name(c, v)) for c, values in vocab.items() for v in values]


def one_hot_columns(vocab: dict[str, list[str]]) -> list[Column]:
    """One 0/1 column per vocabulary value, named prefix_value; unseen values are 0 everywhere."""
    return [F.col(c).eqNullSafe(F.lit(v)).cast("int").alias(name) for c, v, name in one_hot_spec(vocab)]


@dataclass
class Preparation:
    """Fitted preparation: medians, age scaler and category vocabularies."""

    medians: dict[str, float | None]
    age_mean: float | None
    age_std: float
    vocab: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def fit(cls, df: DataFrame, numeric: list[str] | None = None, categories: list[str] | None = None) -> "Preparation":
        numeric = [c for c in (numeric or NUMERIC_COLUMNS) if c in df.columns]
        categories = [c for c in (ONE_HOT_SOURCES if categories is None else categories) if c in df.columns]
        medians = column_medians(df, numeric)
        mean, std = None, 1.0
        if "audience_age" in df.columns:
            age = fill_numeric({"audience_age": medians.get("audience_age")})["audience_age"]
            mean, std = age_scale(df.select(age.alias("audience_age")))
        vocab = vocabularies(df.select(*[e.alias(c) for c, e in fill_text(categories).items()]), categories)
        return cls(medians, mean, std, vocab)

    def transform(
        self, df: DataFrame, keep: list[str] | None = None, one_hot: bool = True, density_age: str = "scaled"
    ) -> DataFrame:
        """Filled, derived and encoded columns of every row; ``keep`` passes columns through.

        Density divides total interactions by scaled age + 1 by default;
        ``density_age="raw"`` divides by the filled raw age + 1 instead, which
        stays positive and bounded for real ages.
        """
        num = fill_numeric({c: m for c, m in self.medians.items() if c in df.columns})
        text = fill_text([c for c in TEXT_COLUMNS if c in df.columns])
        filled = df.select(
            *[F.col(c) for c in (keep or []) if c in df.columns],
            *[e.alias(c) for c, e in {**text, **num}.items()],
        )
        derived = [fx.log_log(c).alias(name) for c, name in zip(INTERACTIONS, LOG_LOG)]
        derived.append(fx.log_target("reach").alias("reach_log"))
        if "impressions" in filled.columns:
            derived.append(fx.log_target("impressions").alias("impressions_log"))
        derived.append(fx.engagement_rate().alias("engagement_rate"))
        if "audience_age" in filled.columns:
            z = F.col("audience_age") if density_age == "raw" else scaled("audience_age", self.age_mean, self.age_std)
            derived.append(fx.engagement_density(z).alias("engagement_density"))
        else:
            derived.append(fx.total_interactions().alias("engagement_density"))
        out = filled.select("*", *derived)
        if one_hot and self.vocab:
            out = out.select("*", *one_hot_columns(self.vocab))
        return out

    def one_hot_names(self) -> list[str]:
        return [name for _, _, name in one_hot_spec(self.vocab)]
