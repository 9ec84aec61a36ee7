"""Repeatable random draws: uniform numbers from the md5 of (seed, purpose, row number).

Unlike ``rand(seed)``, a draw depends only on its row number, not on how rows are
partitioned, so a generated table is the same at any parallelism.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCALE = float(16 ** 13)


def uniform(seed: int, purpose: str, row: Column) -> Column:
    """A number in [0, 1) for this seed, purpose and row."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), row.cast("string")))
    return F.conv(F.substring(h, 1, 13), 16, 10).cast("double") / F.lit(_SCALE)


def integer_between(seed: int, purpose: str, row: Column, low: int, high: Column | int) -> Column:
    """An integer in [low, high], both ends included."""
    high = high if isinstance(high, Column) else F.lit(high)
    return (F.lit(low) + F.floor(uniform(seed, purpose, row) * (high - F.lit(low) + 1))).cast("bigint")


def choice(seed: int, purpose: str, row: Column, values: list) -> Column:
    """One of ``values`` with equal chances."""
    idx = F.floor(uniform(seed, purpose, row) * len(values)).cast("int") + 1
    return F.element_at(F.array(*[F.lit(v) for v in values]), idx)


def weighted_choice(seed: int, purpose: str, row: Column, weights: list[tuple]) -> Column:
    """One value of ``(value, weight)`` pairs with chances proportional to the weights."""
    total = float(sum(w for _, w in weights))
    u = uniform(seed, purpose, row) * total
    expr, acc = None, 0.0
    for value, w in weights:
        acc += w
        expr = F.when(u < acc, F.lit(value)) if expr is None else expr.when(u < acc, F.lit(value))
    return expr.otherwise(F.lit(weights[-1][0]))


def hex_digits(seed: int, purpose: str, row: Column, n: int) -> Column:
    """``n`` lower-case hex digits."""
    return F.substring(F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), row.cast("string"))), 1, n)


def uuid_text(seed: int, purpose: str, row: Column) -> Column:
    """A UUID-shaped text, new for each row and repeatable for the seed."""
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(purpose), row.cast("string")))
    return F.concat_ws("-", F.substring(h, 1, 8), F.substring(h, 9, 4), F.substring(h, 13, 4),
                       F.substring(h, 17, 4), F.substring(h, 21, 12))
