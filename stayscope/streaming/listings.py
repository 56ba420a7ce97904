"""Streaming jobs over listing rows as they arrive, delivery by delivery.

Each job keeps its progress in a checkpoint and lands every micro-batch's
rows under ``batch_id=<n>/month_year=<m>``; a replayed batch overwrites its
own folder, so rows are never counted twice. Results that depend on whole
months (the area mart) or whole listings (the change history) are
recomputed for just the months or listings a batch touched, reading only
those partitions of the landed rows, and written as a new table version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayscope.functions import source_month
from stayscope.operators import scd2
from stayscope.operators.joins import bounded_broadcast
from stayscope.plans import history, marts, models, staging
from stayscope.sources.segments import SegmentedTable, differing_keys
from stayscope.sources.tables import publish
from stayscope.sources.versions import VersionedTable


def land_batch(batch: DataFrame, batch_id: int, landed_root: str) -> None:
    """Write one micro-batch's raw rows, partitioned by month, replacing any earlier try of the batch."""
    (
        batch.withColumn("month_year", source_month("SOURCE_FILE"))
        .write.mode("overwrite")
        .partitionBy("month_year")
        .parquet(f"{landed_root}/batch_id={batch_id}")
    )


def read_landed(spark: SparkSession, landed_root: str, months: list | None = None) -> DataFrame:
    """Landed rows of every batch so far; with ``months``, only those months' folders are listed and read."""
    if months is None:
        return spark.read.parquet(landed_root).drop("batch_id")
    paths = [f"{landed_root}/batch_id=*/month_year={m.isoformat()}" for m in months]
    return spark.read.option("basePath", landed_root).parquet(*paths).drop("batch_id")


def landed_months(spark: SparkSession, landed_root: str, batch_id: int) -> list:
    """Months that a landed micro-batch has rows for. They are in the names of
    its folders, so no column is read."""
    rows = spark.read.schema("month_year date").parquet(f"{landed_root}/batch_id={batch_id}")
    return [r[0] for r in rows.where("month_year is not null").distinct().collect()]


def persisted(handler: Callable) -> Callable:
    """Run a micro-batch handler on the batch kept in memory, since it reads the batch more than once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handler(batch, batch_id)
        finally:
            batch.unpersist()

    return run


def each_delivery(handler: Callable[[DataFrame, str], None]) -> Callable:
    """A micro-batch handler that takes the rows of each arrival time by
    themselves, oldest first, with that time as text."""

    def run(batch: DataFrame, batch_id: int) -> None:
        for (arrival,) in batch.select("INGESTED_AT").distinct().orderBy("INGESTED_AT").collect():
            handler(batch.where(F.col("INGESTED_AT").eqNullSafe(F.lit(arrival))), str(arrival))

    return run


def staged_inputs(rows: DataFrame) -> DataFrame:
    """Listing rows with only the columns that staging reads, so that a batch
    kept in memory holds no descriptions."""
    return rows.select(*staging.RAW_LISTING_COLUMNS, "INGESTED_AT")


def run_batches(stream: DataFrame, handler: Callable, checkpoint: str, mode: str = "append") -> None:
    query = (
        stream.writeStream.outputMode(mode)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class LoadAudit:
    """Running rows, first and last arrival per source file, kept in the stream's state."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.table = VersionedTable(spark, f"{root}/gold/load_audit")
        self.checkpoint = f"{root}/_checkpoints/load_audit"

    def run(self, rows: DataFrame) -> None:
        counts = rows.groupBy(F.col("SOURCE_FILE").alias("source_file")).agg(
            F.count("*").alias("rows_loaded"),
            F.min("INGESTED_AT").cast("timestamp").alias("first_ingested_at"),
            F.max("INGESTED_AT").cast("timestamp").alias("last_ingested_at"),
        )
        run_batches(counts, lambda df, batch_id: self.table.write(df, note=f"batch {batch_id}"), self.checkpoint, "complete")

    def result(self) -> DataFrame:
        return self.table.latest()


class NeighbourhoodMartStream:
    """The area-by-month mart, recomputed for the months each delivery touches.

    Months not touched keep their stored figures; the previous-month counts
    are recomputed over the whole (small) mart after every batch, so a late
    delivery also corrects the months after it.
    """

    def __init__(self, spark: SparkSession, root: str, suburbs: DataFrame, profile: DataFrame):
        self.spark = spark
        self.landed = f"{root}/bronze/listings_stream"
        self.aggregates = VersionedTable(spark, f"{root}/gold/dm_listing_neighbourhood_aggregates")
        self.mart = VersionedTable(spark, f"{root}/gold/dm_listing_neighbourhood")
        self.checkpoint = f"{root}/_checkpoints/neighbourhood_mart"
        # The lookups are written and sized once, not in every micro-batch.
        self.suburbs = bounded_broadcast(publish(suburbs, root, "silver", "stg_lga_suburb"))
        self.profile = bounded_broadcast(publish(profile, root, "gold", "dim_lga_profile"))

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        # The batch is read only here: its rows are wide, too wide to keep in memory.
        land_batch(batch, batch_id, self.landed)
        touched = landed_months(self.spark, self.landed, batch_id)
        if not touched:
            return
        raw = read_landed(self.spark, self.landed, touched).drop("month_year")
        months = models.with_revenue(models.listing_months(staging.stage_listings(raw)))
        fresh = marts.neighbourhood_aggregates(
            models.listing_fact(months, self.suburbs, self.profile, broadcast_rows=None)
        )
        previous = self.aggregates.latest()
        if previous is not None:
            fresh = previous.where(~F.col("month_year").isin(touched)).unionByName(fresh)
        stored = self.aggregates.write(fresh, note=f"batch {batch_id}")
        self.mart.write(marts.finish_neighbourhood(stored), note=f"batch {batch_id}")

    def run(self, rows: DataFrame) -> None:
        run_batches(rows, self._batch, self.checkpoint)

    def result(self) -> DataFrame:
        return self.mart.latest()


def merge_listing_months(table: SegmentedTable, staged: DataFrame, note: str) -> int:
    """Bring stored listing-months up to date with a delivery's staged rows,
    unless that is done; the number of the delivery's state.

    The latest scrape of a month is the later of the one kept so far and the
    new ones, so earlier rows aren't needed.
    """
    if table.position(note) is None:
        buckets = table.touched(staged)
        table.replace(models.listing_months(table.read(buckets=buckets).unionByName(staged)), buckets, note)
    return table.position(note)


class ListingVersions(SegmentedTable):
    """The listing history, of which only the rows that open a version are
    stored, by the month they open in.

    A version's end follows from the next one when a state is read. A new month
    therefore adds its own versions and leaves the files of earlier ones.
    """

    def __init__(self, spark: SparkSession, root: str, months: StructType, buckets: int):
        super().__init__(spark, root, months, history.LISTING_KEY, buckets, month="month_year")
        self.schema = self._versions(spark.createDataFrame([], months)).schema

    def opening(self, state: int | None = None, buckets: Iterable[int] | None = None) -> DataFrame:
        """The stored rows of a state, or of some of its buckets."""
        return super().read(state, buckets)

    def read(self, state: int | None = None) -> DataFrame:
        """The whole history as it was in a state, the newest by default."""
        return self._versions(self.opening(state))

    def _versions(self, opening: DataFrame) -> DataFrame:
        return scd2.versions(opening, history.LISTING_KEY, "month_year")


class ListingHistoryStream:
    """The listing change history, kept as one readable state per delivery.

    A delivery is all rows that arrived at one time. The latest scrape of a
    listing and month can be chosen from the row kept so far and the new ones,
    so only the stored listing-months of the delivery's months are read, never
    earlier raw rows. Which of them and of later months open a version is then
    derived again, as a late row can change both, and the buckets in which that
    made a difference are rewritten; all others keep their files.

    Both tables note the delivery with each state. After a stop within a
    delivery, each goes on from what it has recorded.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.checkpoint = f"{root}/_checkpoints/listing_history"
        self.months: SegmentedTable | None = None
        self.history: ListingVersions | None = None

    def _open(self, rows: DataFrame) -> None:
        """Both tables, with the types that these listing rows lead to."""
        schema = staging.stage_listings(rows).schema
        self.months = SegmentedTable(
            self.spark, f"{self.root}/silver/listing_months_stream", schema, history.LISTING_KEY, self.buckets, month="month_year"
        )
        self.history = ListingVersions(self.spark, f"{self.root}/silver/listings_snapshot", schema, self.buckets)

    def _opening(self, state: int, earlier: set[int], later: set[int]) -> DataFrame:
        """Rows of the buckets ``later`` that open a version. Of earlier months,
        only the rows that opened one are read: the last of them has the checked
        values of all that follow it."""
        before = self.history.opening(buckets=earlier).select(*history.LISTING_KEY, "month_year", *history.LISTING_CHECKED)
        series = self.months.read(state, later).withColumn("_later", F.lit(True)).unionByName(before, allowMissingColumns=True)
        return scd2.starts(series, history.LISTING_KEY, "month_year", history.LISTING_CHECKED).where("_later").drop("_later")

    def _deliver(self, rows: DataFrame, note: str) -> None:
        if self.history.position(note) is not None:
            return
        state = merge_listing_months(self.months, staging.stage_listings(rows), note)
        earlier, later = self.months.other_months(self.months.changed_buckets(state - 1, state), state)
        fresh = self._opening(state, earlier, later).persist()
        try:
            changed = differing_keys(self.history.opening(buckets=later), fresh, [*history.LISTING_KEY, "month_year"])
            self.history.replace(fresh, self.history.touched(changed), note)
        finally:
            fresh.unpersist()

    def run(self, rows: DataFrame) -> None:
        self._open(rows)
        run_batches(staged_inputs(rows), persisted(each_delivery(self._deliver)), self.checkpoint)

    def result(self) -> DataFrame:
        return self.history.read()

    def deliveries(self) -> DataFrame:
        """Per delivery: the history's rows after it, and the listings whose
        versions it changed, from the stored states. Versions change only with
        the rows that open them, and comparing two states reads only the
        segments that they don't share."""
        out = []
        for state, (note, _) in enumerate(self.history.states()):
            buckets = self.history.changed_buckets(state - 1, state)
            changed = differing_keys(self.history.opening(state - 1, buckets), self.history.opening(state, buckets), history.LISTING_KEY)
            out.append(
                self.history.opening(state).agg(F.count("*").alias("history_rows"))
                .join(changed.agg(F.count("*").alias("changed_listings")))
                .select(F.lit(note).cast("timestamp").alias("delivered_at"), "history_rows", "changed_listings")
            )
        if not out:
            return self.spark.createDataFrame([], "delivered_at timestamp, history_rows bigint, changed_listings bigint")
        return reduce(DataFrame.unionByName, out)


HISTORY_OUTPUT = (
    "listing_id", "month_year", "price_per_night", "review_scores_rating", "room_type",
    *scd2.HISTORY_COLUMNS,
)
