"""Change histories of listings, census and the suburb map, and queries over them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators import scd2
from stayscope.plans.staging import CENSUS_COLUMNS, STAGED_LISTING_COLUMNS
from stayscope.sources.versions import VersionedTable

LISTING_KEY = ("listing_id",)
LISTING_CHECKED = ("price_per_night", "review_scores_rating", "room_type")
CENSUS_KEY = ("lga_code",)
CENSUS_CHECKED = ("total_population", "median_household_income")
SUBURB_KEY = ("suburb_name",)
SUBURB_CHECKED = ("lga_name",)


def listing_history_backfill(months: DataFrame) -> DataFrame:
    """Listing versions over all months in one pass, versioned on price, rating and room type."""
    return scd2.backfill(
        months.select(*STAGED_LISTING_COLUMNS), LISTING_KEY, "month_year", LISTING_CHECKED
    )


def month_start(month: dt.date) -> dt.datetime:
    return dt.datetime(month.year, month.month, 1)


def listing_history_monthly(months: DataFrame, table: VersionedTable, month_list: list[dt.date]) -> DataFrame:
    """Apply each month's listing-months in date order, one merge step and one table version per month.

    A restart resumes from the newest complete version: months whose start
    is not after the recorded history are already applied and are skipped.
    """
    history = table.latest()
    # The newest version start already recorded; every step must come after it.
    applied = None
    if history is not None:
        latest = history.agg(F.max("valid_from").cast("date")).collect()[0][0]
        applied = None if latest is None else month_start(latest)
    for month in month_list:
        as_of = month_start(month)
        if applied is not None and as_of <= applied:
            continue
        batch = months.where(F.col("month_year") == F.lit(month)).select(*STAGED_LISTING_COLUMNS)
        if batch.isEmpty():
            continue
        scd2.validate_batch(None, batch, LISTING_KEY, as_of)
        step = scd2.merge(history, batch, LISTING_KEY, LISTING_CHECKED, as_of, validate=False)
        history = table.write(step, note=str(month))
        applied = as_of
    if history is None:
        return months.sparkSession.createDataFrame([], listing_history_schema(months))
    return history


def listing_history_schema(months: DataFrame) -> str:
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in months.select(*STAGED_LISTING_COLUMNS).schema.fields]
    return ", ".join(fields + ["scd_id string", "updated_at timestamp", "valid_from timestamp", "valid_to timestamp"])


def census_snapshot(history: DataFrame | None, census: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One snapshot of the staged census keyed by area code, versioned on population and income."""
    return scd2.merge(history, census.select(*CENSUS_COLUMNS), CENSUS_KEY, CENSUS_CHECKED, as_of)


def split_suburb_batch(suburbs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted suburb rows (one per suburb) and rejected suburbs with their LGA names.

    Exact repeats count once. A NULL suburb, or a suburb with more than one
    LGA name (NULL counting as a name), cannot be keyed and is rejected.
    """
    per_suburb = suburbs.groupBy("suburb_name").agg(
        (F.count_distinct("lga_name") + F.max(F.col("lga_name").isNull().cast("int"))).alias("names"),
        F.array_sort(F.collect_set("lga_name")).alias("lga_names"),
        F.first("lga_name", ignorenulls=False).alias("lga_name"),
    )
    rejected_rule = F.col("suburb_name").isNull() | (F.col("names") > 1)
    accepted = per_suburb.where(~rejected_rule).select("suburb_name", "lga_name")
    rejected = per_suburb.where(rejected_rule).select(
        "suburb_name", "lga_names", F.lit("ambiguous_or_missing_suburb").alias("reason")
    )
    return accepted, rejected


def suburb_snapshot(history: DataFrame | None, accepted: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """One snapshot of the suburb map keyed by suburb, versioned on its LGA name."""
    return scd2.merge(history, accepted, SUBURB_KEY, SUBURB_CHECKED, as_of)


def listing_version_as_of(history: DataFrame, t: dt.datetime | str) -> DataFrame:
    """Each listing's version valid at ``t``."""
    return scd2.versions_as_of(history, t).select(
        "listing_id", "valid_from", "valid_to", "price_per_night", "review_scores_rating", "room_type"
    )


def point_in_time_join(months: DataFrame, history: DataFrame) -> DataFrame:
    """Attach to every listing-month the version valid at its scrape date.

    An equi-join on the listing plus the validity range; a listing has few
    versions, so the range filter runs on small per-key matches.
    """
    versions = history.select(
        F.col("listing_id").alias("_vid"),
        F.col("valid_from").alias("version_valid_from"),
        F.col("valid_to").alias("_valid_to"),
        F.col("price_per_night").alias("version_price"),
        F.col("room_type").alias("version_room_type"),
    )
    t = F.col("scraped_date").cast("timestamp")
    condition = (
        (F.col("listing_id") == F.col("_vid"))
        & (F.col("version_valid_from") <= t)
        & (F.col("_valid_to").isNull() | (t < F.col("_valid_to")))
    )
    return months.select("listing_id", "month_year", "scraped_date").join(versions, condition, "left").select(
        "listing_id", "month_year", "scraped_date", "version_valid_from", "version_price", "version_room_type"
    )


def listing_price_changes(history: DataFrame) -> DataFrame:
    """Every recorded price change: old price, new price and difference."""
    return scd2.value_changes(history, LISTING_KEY, "price_per_night").select(
        "listing_id",
        F.col("valid_from").alias("changed_at"),
        F.col("_old").alias("old_price"),
        F.col("price_per_night").alias("new_price"),
        (F.col("price_per_night") - F.col("_old")).cast("decimal(19,2)").alias("price_diff"),
    )
