"""Size-checked broadcasts.

A side is broadcast only after a count proves it small; beyond the bound the
join falls back to a shuffle join, which is slower but always fits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a broadcast side may hold. Sides here are per-file or per-series lists of
# a few narrow columns, so this stays far below the executors' memory.
BROADCAST_MAX_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it holds at most ``max_rows`` rows, else unchanged."""
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
