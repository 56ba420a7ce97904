"""Keep one row per key: the first by a fixed, total ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order`` descending, NULLs last.

    Columns not named in ``order`` break remaining ties in the frame's column
    order, so the choice never depends on how rows arrive; exact repeats
    collapse to one row. Text compares by code point (Spark orders strings
    by their UTF-8 bytes).

    Spark plans the ``row_number() = 1`` filter as a group limit on both
    sides of the shuffle on ``keys``: each input task sorts its rows and
    sends only its first row per key, so a key with many copies costs one
    row per task in the shuffle, and the final limit picks among those.
    Do not repartition the input by a subset of ``keys`` first: that moves
    the shuffle below the first limit and sends every copy.
    """
    keys = list(keys)
    ordered = list(order) + [c for c in df.columns if c not in keys and c not in order]
    window = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in ordered])
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")
