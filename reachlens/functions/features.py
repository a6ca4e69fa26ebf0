"""Column expressions for post features.

All are built-in Spark expressions, so they stay inside whole-stage code
generation and Catalyst can fold and prune around them.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_log(c: str | Column) -> Column:
    """ln(ln(x + 1) + 1); null for a null or negative count.

    0 maps to 0, 1 to 0.526589, 10 to 1.223156 and 100 to 1.725463.
    """
    x = col(c).cast("double")
    return F.when(x >= 0, F.log1p(F.log1p(x)))


def log_target(c: str | Column) -> Column:
    """ln(x + 1); null where it is undefined (x <= -1)."""
    x = col(c).cast("double")
    return F.when(x > -1, F.log1p(x))


def total_interactions(likes="likes", comments="comments", shares="shares") -> Column:
    return col(likes).cast("double") + col(comments).cast("double") + col(shares).cast("double")


def engagement_rate(likes="likes", comments="comments", shares="shares", reach="reach") -> Column:
    """(likes + comments + shares) / (reach + 1); null when a part is null or reach = -1."""
    return F.try_divide(total_interactions(likes, comments, shares), col(reach).cast("double") + 1.0)


def engagement_density(scaled_age: str | Column, likes="likes", comments="comments", shares="shares") -> Column:
    """(likes + comments + shares) / (scaled age + 1); null where the denominator is 0."""
    return F.try_divide(total_interactions(likes, comments, shares), col(scaled_age) + 1.0)


def hour_of_day(ts: str | Column) -> Column:
    return F.hour(col(ts))


def day_of_week(ts: str | Column) -> Column:
    """0 for Monday through 6 for Sunday."""
    return F.weekday(col(ts))


def weekend_flag(ts: str | Column) -> Column:
    """1 on Saturday and Sunday, 0 otherwise and for a missing timestamp."""
    return F.when(F.weekday(col(ts)).isin(5, 6), F.lit(1)).otherwise(F.lit(0))


def normalized_weights(a: str | Column, b: str | Column, c: str | Column) -> tuple[Column, Column, Column]:
    """|w| / (|a| + |b| + |c|) for each weight; all 0 when the sum is 0."""
    aa, bb, cc = F.abs(col(a)), F.abs(col(b)), F.abs(col(c))
    total = aa + bb + cc
    return tuple(
        F.when(total == 0, F.lit(0.0)).otherwise(F.try_divide(w, total)) for w in (aa, bb, cc)
    )


def leading_weight(a: str | Column, b: str | Column, c: str | Column) -> Column:
    """'Likes', 'Comments' or 'Shares' for the largest weight; ties go to likes, then comments."""
    a, b, c = col(a), col(b), col(c)
    return (
        F.when((a >= b) & (a >= c), F.lit("Likes"))
        .when(b >= c, F.lit("Comments"))
        .otherwise(F.lit("Shares"))
    )


def round_half_even(c: str | Column, places: int = 4) -> Column:
    return F.bround(col(c), places)
