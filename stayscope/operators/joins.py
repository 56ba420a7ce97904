"""Joins against lookup tables whose size is checked before they are broadcast."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup, in rows, that is shipped whole to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    The check counts at most ``max_rows + 1`` rows, which is cheap for a stored
    lookup of any size; an aggregate is computed in full to be counted, so
    store its input first. Above the bound the join falls back to a shuffle
    (sort-merge) join, where adaptive execution still splits skewed keys.
    Spark's own size estimate cannot serve here: after a join it multiplies
    the input sizes and so rules out small lookups built from joins.
    """
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def bounded_broadcasts(*dfs: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> list[DataFrame]:
    """``bounded_broadcast`` of several lookups, their row counts run as concurrent jobs."""
    with ThreadPoolExecutor(max_workers=max(1, len(dfs))) as pool:
        return list(pool.map(lambda df: bounded_broadcast(df, max_rows), dfs))
