"""Join helpers with a checked broadcast.

A side is broadcast only after its row count is known to be under a limit;
above it the planner keeps a shuffle join, which adaptive execution may still
turn into a broadcast at run time from measured sizes. The side is written to
the shared checkpoint folder first, so that counting it and joining it compute
it once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbtally.session import shared_dir

# Largest number of rows shipped to every executor (about 200 MB of narrow
# rows). The resolved ranges of a whole city, about 120,000 segments with two
# names and two sides each, are well below it.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``max_rows`` rows."""
    shared_dir(df.sparkSession)
    stored = df.checkpoint(eager=True)
    return F.broadcast(stored) if stored.count() <= max_rows else stored
