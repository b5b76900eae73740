"""Joins whose small side is broadcast only after its rows were counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast of df, a few numbers wide and cheap to count, if it has no more than rows rows.

    A larger df is returned as it is, and Spark shuffles both sides of the join.
    """
    return F.broadcast(df) if df.count() <= rows else df
