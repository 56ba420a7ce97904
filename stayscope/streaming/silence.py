"""Alerts for listings that haven't been scraped for months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayscope.functions import source_month
from stayscope.sources.segments import SegmentedTable
from stayscope.sources.tables import replace_partition, table_path
from stayscope.streaming.listings import each_delivery, persisted, run_batches

SILENT_MONTHS = 3
ALERT_COLUMNS = ("listing_id", "last_month", "newest_month", "alerted_at")


def _silent(last: str, newest: str) -> F.Column:
    months = (F.year(newest) - F.year(last)) * 12 + F.month(newest) - F.month(last)
    return F.coalesce(months >= SILENT_MONTHS, F.lit(False))


class ListingSilenceStream:
    """Raises an alert when a listing's latest month falls three months behind
    the latest of all.

    What is kept is one row per listing: its latest month. A delivery that
    brings no newer month can only silence its own listings, so it reads and
    rewrites just their buckets. Alerts are written before the months that
    gave rise to them are recorded; after a stop in between, the delivery is
    taken again and replaces its own alerts.
    """

    def __init__(self, spark: SparkSession, root: str, buckets: int = 32):
        self.spark, self.root = spark, root.rstrip("/")
        schema = StructType().add("listing_id", "long").add("last_month", "date")
        self.months = SegmentedTable(spark, f"{root}/silver/latest_months", schema, ["listing_id"], buckets)
        self.checkpoint = f"{root}/_checkpoints/listing_silence"
        self.newest = None

    def _deliver(self, rows: DataFrame, note: str) -> None:
        if self.months.position(note) is not None:
            return
        seen = rows.groupBy(F.col("LISTING_ID").cast("long").alias("listing_id")).agg(F.max(source_month("SOURCE_FILE")).alias("seen_month"))
        if self.newest is None:
            self.newest = self.months.read().agg(F.max("last_month")).first()[0]
        latest = seen.agg(F.max("seen_month")).first()[0]
        newest = max((m for m in (self.newest, latest) if m), default=None)
        buckets = self.months.touched(seen)
        before = self.months.read(buckets=buckets if newest == self.newest else None)
        joined = before.withColumnRenamed("last_month", "known_month").join(seen, "listing_id", "full_outer").select(
            "listing_id",
            "known_month",
            F.greatest("known_month", "seen_month").alias("last_month"),
            F.lit(self.newest).cast("date").alias("newest_before"),
            F.lit(newest).cast("date").alias("newest_month"),
            F.lit(note).cast("timestamp").alias("alerted_at"),
        )
        alerts = joined.where(_silent("last_month", "newest_month") & ~_silent("known_month", "newest_before"))
        replace_partition(alerts.select(*ALERT_COLUMNS), self.root, "gold", "listing_silence_alerts", delivery=len(self.months.states()))
        self.months.replace(joined, buckets, note)
        self.newest = newest

    def run(self, rows: DataFrame) -> None:
        # A batch is kept in memory, so it holds only what is read of it.
        seen = rows.select("LISTING_ID", "SOURCE_FILE", "INGESTED_AT")
        run_batches(seen, persisted(each_delivery(self._deliver)), self.checkpoint)

    def result(self) -> DataFrame:
        """All alerts so far."""
        return self.spark.read.parquet(table_path(self.root, "gold", "listing_silence_alerts")).select(*ALERT_COLUMNS)
