"""Alerts for columns that suddenly lack values in a new delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayscope.plans import staging
from stayscope.streaming.listings import run_batches

ALERT_COLUMNS = ("source_file", "delivered_at", "column_name", "rows", "null_share", "earlier_null_share")


def null_counts(raw: DataFrame) -> DataFrame:
    """Per delivered file and staged column: its rows and how many are NULL."""
    staged = raw.select(
        F.col("SOURCE_FILE").alias("source_file"),
        F.col("INGESTED_AT").cast("timestamp").alias("delivered_at"),
        F.struct(*staging.staged_listing_columns(raw)).alias("staged"),
    )
    nulls = [F.count_if(F.col(f"staged.{c}").isNull()).alias(c) for c in staging.STAGED_LISTING_COLUMNS]
    counted = staged.groupBy("source_file", "delivered_at").agg(F.count("*").alias("rows"), *nulls)
    return counted.unpivot(
        ["source_file", "delivered_at", "rows"], list(staging.STAGED_LISTING_COLUMNS), "column_name", "nulls"
    )


def sudden_gaps(counts: DataFrame) -> DataFrame:
    """Deliveries whose share of NULLs in a column is more than 0.05 above that
    of all rows that arrived before; the first arrival has none to compare."""
    earlier = (
        Window.partitionBy("column_name")
        .orderBy(F.unix_micros("delivered_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    whole = lambda c: F.col(c).cast("decimal(18,0)")
    # In whole numbers, as a difference of exactly 0.05 must not raise an alert.
    above = whole("nulls") * whole("earlier_rows") - whole("earlier_nulls") * whole("rows")
    return (
        counts.withColumn("earlier_rows", F.sum("rows").over(earlier))
        .withColumn("earlier_nulls", F.sum("nulls").over(earlier))
        .where(20 * above > whole("rows") * whole("earlier_rows"))
        .withColumn("null_share", F.col("nulls") / F.col("rows"))
        .withColumn("earlier_null_share", F.col("earlier_nulls") / F.col("earlier_rows"))
        .select(*ALERT_COLUMNS)
    )


class DeliveryHealthStream:
    """Keeps the NULL counts of every delivery and raises its alerts once.

    Both are written per micro-batch, so a batch that is replayed after a stop
    replaces its own counts and alerts.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.counts = f"{root}/silver/delivery_null_counts"
        self.alerts = f"{root}/gold/delivery_health_alerts"
        self.checkpoint = f"{root}/_checkpoints/delivery_health"

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        null_counts(batch).write.mode("overwrite").parquet(f"{self.counts}/batch_id={batch_id}")
        counts = self.spark.read.parquet(self.counts)
        new = counts.where(F.col("batch_id") == batch_id).select("source_file", "delivered_at").distinct()
        raised = sudden_gaps(counts).join(new, ["source_file", "delivered_at"], "left_semi")
        raised.select(*ALERT_COLUMNS).write.mode("overwrite").parquet(f"{self.alerts}/batch_id={batch_id}")

    def run(self, rows: DataFrame) -> None:
        run_batches(rows, self._batch, self.checkpoint)

    def result(self) -> DataFrame:
        return self.spark.read.parquet(self.alerts).select(*ALERT_COLUMNS)
