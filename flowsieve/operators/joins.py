"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, in rows, that is broadcast to every task.
BROADCAST_MAX_ROWS = 200_000


def join_small(big: DataFrame, small: DataFrame, on, how: str = "inner",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``big`` with a side expected to be small.

    The small side is counted first; only when it holds at most ``max_rows``
    rows is it broadcast (no shuffle of ``big``, and a hot join key costs
    nothing). Beyond that bound the join is left to the planner (sort-merge
    join with adaptive skew splitting)."""
    if small.count() <= max_rows:
        return big.join(F.broadcast(small), on, how)
    return big.join(small, on, how)
