"""Joins and groupings whose tasks stay small however large the tables are."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.session import shared_root

FEW = 2_000_000  # rows of a few short columns that every task can hold
EACH = 500_000  # rows of a task


def settled(df: DataFrame) -> DataFrame:
    """``df``, computed once.  If its rows are few, a join sends them to every task and leaves the other side where it is."""
    shared_root(df.sparkSession)
    kept = df.checkpoint()
    return F.broadcast(kept) if kept.count() <= FEW else kept


def spread(df: DataFrame, *keys: str, rows: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` over more tasks the more rows it has; a table that is small anyway stays as it is."""
    rows = df.count() if rows is None else rows
    usual = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(max(usual, rows // EACH + 1), *keys) if rows > 4 * EACH else df
