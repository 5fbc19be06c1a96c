"""Join helpers with an explicit size check before broadcasting."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Lookup tables larger than this are joined by shuffle instead of broadcast.
DEFAULT_BROADCAST_ROWS = 2_000_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` holds at most ``max_rows`` rows.

    Reads no more than ``max_rows + 1`` rows, so the check stays cheap even
    when the table turns out to be large.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast if it is proven small; otherwise leave the
    join strategy to the optimizer (shuffle join, or a runtime broadcast
    when adaptive execution measures it small)."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df
