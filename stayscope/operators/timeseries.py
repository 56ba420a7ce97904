"""Month-over-month helpers for frames keyed by entity and month."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_previous_calendar_month(
    df: DataFrame,
    keys: Sequence[str],
    values: Sequence[str],
    month: str = "month_year",
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<value>`` holding each value from the calendar month just before.

    The previous row of the same keys counts only when it is exactly one
    calendar month earlier; after a gap the previous values are NULL. NULL
    keys form their own series. ``(keys, month)`` must be unique.

    The window partitions by the entity keys, so every series is sorted in
    the task that holds it; series are short (one row per month).
    """
    window = Window.partitionBy(*keys).orderBy(month)
    prev_month = F.lag(month).over(window)
    adjacent = prev_month == F.add_months(F.col(month), -1)
    out = df
    for value in values:
        out = out.withColumn(f"{prefix}{value}", F.when(adjacent, F.lag(value).over(window)))
    return out


def growth_pct(current: Column | str, previous: Column | str) -> Column:
    """``(current - previous) / previous * 100`` as a double; NULL when previous is 0 or either is NULL."""
    cur = F.col(current) if isinstance(current, str) else current
    prev = F.col(previous) if isinstance(previous, str) else previous
    return F.try_divide((cur.cast("double") - prev.cast("double")), prev.cast("double")) * F.lit(100.0)
