"""Joins against small, already-aggregated tables.

A side is broadcast only after its row count has been measured and found
under a limit; beyond the limit the join stays a shuffle join, where adaptive
execution splits skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 1_000_000


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "left",
    *,
    max_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when it has at most ``max_rows`` rows.

    The count is one action over the small side (typically a grouped result).
    """
    rows = small.limit(max_rows + 1).count()
    side = F.broadcast(small) if rows <= max_rows else small
    return big.join(side, on, how)
