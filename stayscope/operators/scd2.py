"""Type-2 change history: versions with ``[valid_from, valid_to)`` validity.

Two ways to build the same history:

* ``backfill`` derives every version from a full series in one pass: a
  ``lag`` per key finds the periods whose checked values differ from the
  key's previous period, and a ``lead`` closes each version at the next.
* ``merge`` applies one batch at a time ``as_of``: new keys open a version,
  keys whose checked values changed close the open version and open another,
  and everything else is kept as it was.

Checked values compare with NULL equal to NULL, column by column. Both
shuffle only on the key, so the work spreads evenly when keys are many.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HISTORY_COLUMNS = ("scd_id", "updated_at", "valid_from", "valid_to")


class HistoryError(ValueError):
    """A batch or time that the history cannot accept."""


def version_id(keys: Sequence[str], valid_from: Column) -> Column:
    """Text id unique per version: a hash of the key values and the version start."""
    parts = [F.col(k).cast("string") for k in keys] + [F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS")]
    return F.sha2(F.concat_ws("|", *parts), 256)


def timestamp(t: dt.datetime | str) -> Column:
    """A wall-clock timestamp literal, read in the session time zone."""
    text = t.isoformat(sep=" ") if isinstance(t, dt.datetime) else str(t)
    return F.lit(text).cast("timestamp")


def _any_changed(old: Sequence[Column], new: Sequence[Column]) -> Column:
    return reduce(lambda a, b: a | b, [~o.eqNullSafe(n) for o, n in zip(old, new)])


def backfill(
    series: DataFrame,
    keys: Sequence[str],
    period: str,
    checked: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """History of a series with one row per key and period, versioned on ``checked``.

    A key's first period opens a version; a later period whose checked values
    differ from the key's previous period opens the next one. Periods where
    the key is absent change nothing, and a return to earlier values is a new
    version. ``valid_from`` is the period's start; ``valid_to`` the next
    version's ``valid_from``, NULL for the open version.
    """
    return versions(starts(series.select(*(columns or series.columns)), keys, period, checked), keys, period)


def starts(series: DataFrame, keys: Sequence[str], period: str, checked: Sequence[str]) -> DataFrame:
    """The rows of a series that open a version."""
    by_key = Window.partitionBy(*keys).orderBy(period)
    first = F.lag(period).over(by_key).isNull()
    changed = _any_changed([F.lag(c).over(by_key) for c in checked], [F.col(c) for c in checked])
    return series.select("*", (first | changed).alias("_opens")).where("_opens").drop("_opens")


def versions(opening: DataFrame, keys: Sequence[str], period: str) -> DataFrame:
    """The history that follows from the rows that open its versions: each
    lasts until the key's next one."""
    by_version = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        opening.withColumn("valid_from", F.col(period).cast("timestamp"))
        .withColumn("valid_to", F.lead("valid_from").over(by_version))
        .select(
            *opening.columns,
            version_id(keys, F.col("valid_from")).alias("scd_id"),
            F.col("valid_from").alias("updated_at"),
            "valid_from",
            "valid_to",
        )
    )


def validate_batch(history: DataFrame | None, batch: DataFrame, keys: Sequence[str], as_of: dt.datetime | str) -> None:
    """Reject a batch with NULL or repeated keys, or an ``as_of`` not after every recorded version.

    Both checks are aggregations that return at most one row to the driver.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    bad = (
        batch.groupBy(*keys)
        .agg(F.count("*").alias("n"))
        .where((F.col("n") > 1) | any_null)
        .limit(1)
        .collect()
    )
    if bad:
        raise HistoryError(f"batch key {dict(bad[0].asDict())} is NULL or repeated")
    if history is not None:
        late = history.agg(F.coalesce(F.max("valid_from") >= timestamp(as_of), F.lit(False)).alias("late"))
        if late.collect()[0]["late"]:
            raise HistoryError(f"as_of {as_of} is not after the latest version start")


def merge(
    history: DataFrame | None,
    batch: DataFrame,
    keys: Sequence[str],
    checked: Sequence[str],
    as_of: dt.datetime | str,
    validate: bool = True,
) -> DataFrame:
    """One step of the history at ``as_of``; returns the whole history afterwards.

    Open versions are full-outer-joined with the batch on the key, and each
    joined row emits the kept or closed old version and, when needed, the new
    one, in a single pass. Closed versions pass through untouched; unchecked
    columns of an unchanged key are not updated; keys absent from the batch
    stay open.
    """
    keys = list(keys)
    columns = list(batch.columns)
    if validate:
        validate_batch(history, batch, keys, as_of)
    stamp = timestamp(as_of)
    if history is None:
        return batch.select(
            *columns,
            version_id(keys, stamp).alias("scd_id"),
            stamp.alias("updated_at"),
            stamp.alias("valid_from"),
            F.lit(None).cast("timestamp").alias("valid_to"),
        )

    history_columns = [*columns, *HISTORY_COLUMNS]
    closed = history.where(F.col("valid_to").isNotNull()).select(*history_columns)
    open_versions = history.where(F.col("valid_to").isNull()).select(
        *keys,
        F.struct(*[F.col(c) for c in history_columns if c not in keys]).alias("_old"),
    )
    incoming = batch.select(*keys, F.struct(*[F.col(c) for c in columns if c not in keys]).alias("_new"))
    joined = open_versions.join(incoming, keys, "full_outer")

    in_old = F.col("_old").isNotNull()
    in_new = F.col("_new").isNotNull()
    changed = in_old & in_new & _any_changed(
        [F.col(f"_old.{c}") for c in checked], [F.col(f"_new.{c}") for c in checked]
    )

    def out(source: str, valid_to: Column, fresh: bool) -> Column:
        fields = []
        for c in columns:
            fields.append((F.col(c) if c in keys else F.col(f"{source}.{c}")).alias(c))
        if fresh:
            fields += [
                version_id(keys, stamp).alias("scd_id"),
                stamp.alias("updated_at"),
                stamp.alias("valid_from"),
            ]
        else:
            fields += [F.col(f"{source}.{c}").alias(c) for c in ("scd_id", "updated_at", "valid_from")]
        fields.append(valid_to.cast("timestamp").alias("valid_to"))
        return F.struct(*fields)

    emitted = F.array_compact(
        F.array(
            F.when(in_old, out("_old", F.when(changed, stamp), fresh=False)),
            F.when(in_new & (~in_old | changed), out("_new", F.lit(None), fresh=True)),
        )
    )
    current = joined.select(F.explode(emitted).alias("_v")).select("_v.*")
    return closed.unionByName(current)


def as_of(history: DataFrame, t: Column) -> Column:
    """Predicate: the version is valid at ``t`` (start inclusive, end exclusive)."""
    return (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))


def versions_as_of(history: DataFrame, t: dt.datetime | str) -> DataFrame:
    """The version of each key valid at ``t``; keys first seen after ``t`` are absent."""
    return history.where(as_of(history, timestamp(t)))


def value_changes(history: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Versions whose ``value`` differs (NULL equal to NULL) from the key's previous version.

    Adds ``_old`` (previous value); the first version of a key is not a change.
    """
    previous = Window.partitionBy(*keys).orderBy("valid_from")
    return (
        history.withColumn("_has_prev", F.lag("valid_from").over(previous).isNotNull())
        .withColumn("_old", F.lag(value).over(previous))
        .where(F.col("_has_prev") & ~F.col(value).eqNullSafe(F.col("_old")))
        .drop("_has_prev")
    )
