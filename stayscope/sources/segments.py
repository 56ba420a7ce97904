"""Tables kept in parts by key, of which a change rewrites only those it touches.

The rows of a key always lie in one of a fixed number of buckets, or in one for
each month, so that a new month leaves those before it alone. A state of
the table is a list that names one stored segment for each bucket that has
rows. Segments are never altered: a change writes new ones for its buckets and
then records a new list, which names the old segments of all other buckets
again. Every earlier state therefore stays readable, and a job that stops
before its list is recorded has changed nothing.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MANIFEST = "state int, note string, bucket int, segment string"


class SegmentedTable:
    """A table of ``schema`` in ``buckets`` parts by ``keys``; one writer at a time.
    With the date column ``month``, each month has that many parts.

    More buckets mean smaller rewrites and more files. Choose as many as keep a
    bucket within a few hundred MB; the number can't change afterwards.
    """

    def __init__(self, spark: SparkSession, root: str, schema: StructType, keys: Sequence[str], buckets: int = 32, month: str | None = None):
        self.spark, self.root = spark, root.rstrip("/")
        # A table may store less than it gives when read.
        self.schema = self.stored = schema
        self.keys, self.buckets, self.month = list(keys), buckets, month
        # Notes and segments of all states, in order.
        self._states: list[tuple[str, dict[int, str]]] | None = None

    def bucket(self) -> Column:
        """Bucket of a row. Those of later months have higher numbers; rows
        without a month come first."""
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int")
        if self.month is None:
            return bucket
        return bucket + self.buckets * F.coalesce(12 * F.year(self.month) + F.month(self.month), F.lit(0))

    def other_months(self, buckets: set[int], state: int) -> tuple[set[int], set[int]]:
        """All buckets of a state with the keys of ``buckets``: those of months
        before the first of theirs, and those from it on."""
        first = min(buckets, default=0) // self.buckets
        alike = {b for b in self._segments(state) if b % self.buckets in {c % self.buckets for c in buckets}}
        earlier = {b for b in alike if b // self.buckets < first}
        return earlier, alike - earlier

    def states(self) -> list[tuple[str, dict[int, str]]]:
        """Note and segments by bucket of every state, oldest first."""
        if self._states is None:
            try:
                rows = self.spark.read.schema(MANIFEST).parquet(f"{self.root}/_manifest").collect()
            except AnalysisException as error:
                if error.getCondition() != "PATH_NOT_FOUND":
                    raise
                rows = []
            found: dict[int, tuple[str, dict[int, str]]] = {}
            for row in rows:
                segments = found.setdefault(row.state, (row.note, {}))[1]
                # Each list has one row without a bucket, so that an empty state is one too.
                if row.bucket is not None:
                    segments[row.bucket] = row.segment
            self._states = [found[state] for state in sorted(found)]
        return self._states

    def position(self, note: str) -> int | None:
        """Number of the newest state recorded with ``note``; None without one."""
        return max((i for i, (known, _) in enumerate(self.states()) if known == note), default=None)

    def _segments(self, state: int) -> dict[int, str]:
        return self.states()[state][1] if 0 <= state < len(self.states()) else {}

    def _read(self, segments: Iterable[str]) -> DataFrame:
        paths = [f"{self.root}/{segment}" for segment in segments]
        if not paths:
            return self.spark.createDataFrame([], self.stored)
        return self.spark.read.schema(self.stored).parquet(*paths)

    def read(self, state: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """Rows of a state, the newest by default, or of some of its buckets.
        The state before the first is empty."""
        segments = self._segments(len(self.states()) - 1 if state is None else state)
        return self._read(segments[b] for b in sorted(segments if buckets is None else segments.keys() & set(buckets)))

    def changed_buckets(self, before: int, after: int) -> set[int]:
        """Buckets whose segments two states don't share."""
        old, new = self._segments(before), self._segments(after)
        return {b for b in old.keys() | new.keys() if old.get(b) != new.get(b)}

    def touched(self, rows: DataFrame) -> set[int]:
        """Buckets in which the keys of ``rows`` lie."""
        return {r[0] for r in rows.select(self.bucket()).distinct().collect()}

    def replace(self, rows: DataFrame, buckets: set[int], note: str) -> None:
        """Record a new state in which ``rows`` are all rows of ``buckets``.
        Rows of other buckets are left out."""
        number = len(self.states())
        segments = dict(self._segments(number - 1))
        for bucket in buckets:
            segments.pop(bucket, None)
        if buckets:
            folder = f"segments/{number:06d}"
            held = Observation("buckets with rows")
            (
                rows.select(*self.stored.names, self.bucket().alias("bucket"))
                .where(F.col("bucket").isin(sorted(buckets)))
                .repartition("bucket")
                .observe(held, F.collect_set("bucket").alias("held"))
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "static")
                .partitionBy("bucket")
                .parquet(f"{self.root}/{folder}")
            )
            segments.update({b: f"{folder}/bucket={b}" for b in held.get["held"] or ()})
        entries = [{"state": number, "note": note}]
        entries += [{"state": number, "note": note, "bucket": b, "segment": s} for b, s in sorted(segments.items())]
        listed = F.from_json(F.lit(json.dumps(entries)), f"array<struct<{MANIFEST}>>")
        self.spark.range(0, 1, 1, 1).select(F.inline(listed)).write.mode("append").parquet(f"{self.root}/_manifest")
        self.states().append((note, segments))


def differing_keys(before: DataFrame, after: DataFrame, keys: Sequence[str], ignored: Sequence[str] = ()) -> DataFrame:
    """Distinct ``keys`` whose rows differ between two tables in any column but
    the ``ignored`` ones; NULL equals NULL, and repeated rows count.

    Rows are compared by sums of 64-bit hashes, so that only these are shuffled."""
    columns = [c for c in after.columns if c not in ignored]
    # The hash skips NULLs, so it also takes where they are.
    row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(20,0)")
    signed = before.select(*keys, (-row).alias("_row")).unionByName(after.select(*keys, row.alias("_row")))
    return signed.groupBy(*keys).agg(F.sum("_row").alias("_row")).where("_row <> 0").select(*keys)
