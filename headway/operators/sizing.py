"""Size-checked broadcast of a derived DataFrame.

A side is broadcast only when a bounded count proves it small; otherwise it is left to a
shuffle join (which adaptive execution may still turn into a broadcast from measured sizes).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest row count broadcast on the strength of a count: a few keys or short rows per entry.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows. The count stops after
    ``max_rows + 1`` rows, so checking a large side costs no more than reading that many."""
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df
