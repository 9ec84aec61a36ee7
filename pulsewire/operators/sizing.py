"""Size checks that decide between a broadcast and a shuffle join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is copied to every executor. A catalogue row after
# projection is well under 200 bytes, so this bounds a broadcast near 100 MB.
BROADCAST_MAX_ROWS = 500_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; stops counting past the bound."""
    return df.limit(max_rows + 1).count() <= max_rows


def maybe_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> tuple[DataFrame, bool]:
    """``df`` marked for broadcast when its size is proven small, else unchanged."""
    if fits_broadcast(df, max_rows):
        return F.broadcast(df), True
    return df, False
