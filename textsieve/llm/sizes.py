"""Broadcasts behind a check of size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few narrow columns that every executor can hold.
BROADCAST_ROWS = 200_000


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Ask for a broadcast of `rows`, a materialized table of narrow rows, if it has few; else leave the join to Spark."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
