"""Joins to small dimension tables, broadcast only behind a row-count bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every executor; larger tables are shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def broadcast_if_bounded(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``dim`` for broadcast when it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows, so it stays cheap even when the table
    turns out to be large; above the bound the join falls back to a shuffle join.
    """
    rows = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if rows <= max_rows else dim
