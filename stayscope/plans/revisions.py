"""What each delivery changes in the published area-by-month mart."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.joins import bounded_broadcasts
from stayscope.plans import marts, models, staging
from stayscope.sources.tables import publish
from stayscope.sources.versions import VersionedTable

FIGURES = ("total_listings", "active_listings", "median_price", "total_estimated_revenue")


def mart_changes(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """Rows of the mart that are new, gone or differ in a figure, with both values."""
    before = after.limit(0) if before is None else before
    old = before.select(
        F.col("lga_name").alias("old_lga"), F.col("month_year").alias("old_month"),
        *(F.col(c).alias(f"previous_{c}") for c in FIGURES), F.lit(True).alias("was"),
    )
    new = after.select("lga_name", "month_year", *FIGURES, F.lit(True).alias("is"))
    same_row = F.col("lga_name").eqNullSafe(F.col("old_lga")) & F.col("month_year").eqNullSafe(F.col("old_month"))
    differs = reduce(lambda a, b: a | b, (~F.col(c).eqNullSafe(F.col(f"previous_{c}")) for c in FIGURES))
    change = F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed").when(differs, "changed")
    return (
        new.join(old, same_row, "full_outer")
        .select(
            F.when(F.col("is"), F.col("lga_name")).otherwise(F.col("old_lga")).alias("lga_name"),
            F.when(F.col("is"), F.col("month_year")).otherwise(F.col("old_month")).alias("month_year"),
            change.alias("change"),
            *(c for figure in FIGURES for c in (figure, f"previous_{figure}")),
        )
        .where("change is not null")
    )


def mart_revision_history(raw: DataFrame, suburbs: DataFrame, profile: DataFrame, root: str) -> DataFrame:
    """Republish the mart after every delivery and log the figures it revised.

    A delivery is all rows with one arrival time. Only the months it has rows
    for are computed again, from their own partitions. Its log is written
    before the mart's next version, so a run that stops in between and starts
    again with the same ``root`` repeats that delivery and logs it once.
    """
    arrived = F.unix_micros(F.col("INGESTED_AT").cast("timestamp")).alias("arrived")
    staged = publish(raw.select(*staging.staged_listing_columns(raw), arrived), root, "silver", "arrivals", ["month_year"])
    suburbs, profile = bounded_broadcasts(
        publish(suburbs, root, "silver", "stg_lga_suburb"), publish(profile, root, "gold", "dim_lga_profile")
    )
    # One row per delivery, with its months.
    deliveries = staged.groupBy("arrived").agg(
        F.collect_set("month_year").alias("months"), F.count_if(F.col("month_year").isNull()).alias("undated")
    )
    figures = VersionedTable(staged.sparkSession, f"{root}/gold/dm_listing_neighbourhood_aggregates")
    mart = VersionedTable(staged.sparkSession, f"{root}/gold/dm_listing_neighbourhood")
    log_root = f"{root}/gold/mart_revisions"
    for number, delivery in enumerate(deliveries.orderBy("arrived").collect(), start=1):
        if number <= figures.latest_version():
            continue
        touched = F.coalesce(F.col("month_year").isin(delivery["months"]), F.lit(delivery["undated"] > 0))
        rows = staged.where(touched & (F.col("arrived") <= delivery["arrived"]))
        months = models.with_revenue(models.listing_months(rows))
        fresh = publish(
            marts.neighbourhood_aggregates(models.listing_fact(months, suburbs, profile, broadcast_rows=None)),
            root, "work", f"revised_{number:06d}",
        )
        before = figures.latest()
        changes = mart_changes(None if before is None else before.where(touched), fresh)
        delivered_at = F.timestamp_micros(F.lit(delivery["arrived"])).alias("delivered_at")
        publish(changes.select(delivered_at, "*"), log_root, f"delivery={number}", "")
        whole = fresh if before is None else before.where(~touched).unionByName(fresh)
        mart.write(marts.finish_neighbourhood(whole), note=f"delivery {number}")
        figures.write(whole, note=f"delivery {number}")
    return staged.sparkSession.read.parquet(log_root).drop("delivery")
