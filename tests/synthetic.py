"""Seeded synthetic posts with planted per-platform effects, at any size.

Every value is a function of (seed, field, post_id) through a 64-bit hash, so
the table is the same for the same n and seed however Spark partitions
``range(n)``, and it is generated in parallel with no driver-side loop.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

PLATFORMS = ["Facebook", "Instagram", "LinkedIn", "Twitter"]
POST_TYPES = ["Image", "Video", "Link"]
SENTIMENTS = ["Positive", "Negative", "Neutral"]

# Planted effect of likes, comments and shares on reach, per platform.
PLATFORM_EFFECTS = {
    "Instagram": (1.8, 2.5, 1.5),
    "Twitter": (0.5, 1.0, 12.0),
    "LinkedIn": (0.7, 10.0, 3.0),
    "Facebook": (1.0, 2.0, 5.0),
}
# Reach multiplier per post type.
TYPE_MULTIPLIERS = {"Video": 2.0, "Image": 1.2, "Link": 0.8}
NOISE_MEAN, NOISE_STD, MIN_REACH = 500.0, 200.0, 100

_FIELDS = ["platform", "post_type", "sentiment", "day", "hour", "likes", "comments", "shares", "age", "noise_a", "noise_b", "impressions"]
_MANTISSA = float(2**53)


def _uniform(seed: int, field: str) -> Column:
    """Uniform in [0, 1) from the top 53 bits of a seeded hash of (field, id)."""
    h = F.xxhash64(F.lit(seed), F.lit(_FIELDS.index(field)), F.col("id"))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(_MANTISSA)


def _pick(seed: int, field: str, values: list[str]) -> Column:
    idx = F.floor(_uniform(seed, field) * len(values)).cast("int")
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx + 1)


def _integer(seed: int, field: str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi]."""
    return (F.lit(lo) + F.floor(_uniform(seed, field) * (hi - lo + 1))).cast("long")


def generate_posts(spark: SparkSession, n: int = 30_000, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """n synthetic posts, ``post_id`` 0..n-1, with reach = max(100, trunc(base * m + e)), e ~ N(500, 200)."""
    ids = spark.range(0, n, 1, partitions) if partitions else spark.range(n)
    base = ids.select(
        F.col("id").alias("post_id"),
        F.col("id"),
        _pick(seed, "platform", PLATFORMS).alias("platform"),
        _pick(seed, "post_type", POST_TYPES).alias("post_type"),
        _pick(seed, "sentiment", SENTIMENTS).alias("sentiment"),
        (
            F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")
            + F.make_dt_interval(_integer(seed, "day", 0, 364), _integer(seed, "hour", 0, 23))
        ).alias("post_timestamp"),
        _integer(seed, "likes", 10, 4999).alias("likes"),
        _integer(seed, "comments", 5, 1199).alias("comments"),
        _integer(seed, "shares", 1, 799).alias("shares"),
        _integer(seed, "age", 18, 64).alias("audience_age"),
        # Box-Muller: 1 - u lies in (0, 1], so the log is finite.
        (
            F.sqrt(-2.0 * F.log(1.0 - _uniform(seed, "noise_a"))) * F.cos(2 * math.pi * _uniform(seed, "noise_b"))
        ).alias("_z"),
        _uniform(seed, "impressions").alias("_u"),
    )
    effect = None
    for platform, (a, b, c) in PLATFORM_EFFECTS.items():
        expr = F.lit(a) * F.col("likes") + F.lit(b) * F.col("comments") + F.lit(c) * F.col("shares")
        effect = F.when(F.col("platform") == platform, expr) if effect is None else effect.when(F.col("platform") == platform, expr)
    mult = None
    for post_type, m in TYPE_MULTIPLIERS.items():
        mult = F.when(F.col("post_type") == post_type, F.lit(m)) if mult is None else mult.when(F.col("post_type") == post_type, F.lit(m))
    noise = F.lit(NOISE_MEAN) + F.lit(NOISE_STD) * F.col("_z")
    reach = F.greatest(F.lit(MIN_REACH).cast("long"), (effect * mult + noise).cast("long"))
    out = base.withColumn("reach", reach)
    out = out.withColumn("impressions", (F.col("reach") * (1.2 + 1.3 * F.col("_u"))).cast("long"))
    return out.select(
        "post_id", "platform", "post_type", "sentiment", "post_timestamp",
        "likes", "comments", "shares", "audience_age", "reach", "impressions",
    )
