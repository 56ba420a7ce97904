"""Runnable jobs: each reads the landed tables below ``source_dir`` and returns a DataFrame.

These are the entry points a scheduler calls, one per report or table. Each
composes the DataFrame functions of ``stayscope.plans`` and, where the job's
purpose is to publish a table, writes it below the session's shared folder
(``spark.checkpoint.dir``) and returns it read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.functions import source_month
from stayscope.operators import scd2
from stayscope.operators.quality import run_checks
from stayscope.operators.rules import discover_rules
from stayscope.plans.checks import DECLARED_CHECKS
from stayscope.plans import analytics, comparables, history, location, marts, models, price_breaks, pricing, reports, revisions, shared_hosts, staging
from stayscope.session import new_warehouse
from stayscope.sources.tables import publish, read_table, table_path
from stayscope.sources.versions import VersionedTable


# ---------------------------------------------------------------- building blocks


def staged_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_listings(read_table(spark, source_dir, "listing_scrapes"))


def staged_suburbs(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_lga_suburbs(read_table(spark, source_dir, "lga_suburbs"))


def staged_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_lga_codes(read_table(spark, source_dir, "lga_codes"))


def staged_census(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_census(read_table(spark, source_dir, "census_g01"), read_table(spark, source_dir, "census_g02"))


def listing_months(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.listing_months(staged_listings(spark, source_dir))


def months_with_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.with_revenue(listing_months(spark, source_dir))


def lga_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.lga_profile(staged_codes(spark, source_dir), staged_census(spark, source_dir))


def listing_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.listing_fact(
        months_with_revenue(spark, source_dir),
        staged_suburbs(spark, source_dir),
        lga_profile(spark, source_dir),
    )


def lookup_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The tables that are built from lookups alone, by the names that checks use."""
    return {
        "stg_census": staged_census(spark, source_dir),
        "stg_lga_codes": staged_codes(spark, source_dir),
        "stg_lga_suburb": staged_suburbs(spark, source_dir),
        "dim_lga_profile": lga_profile(spark, source_dir),
    }


def _publish(spark: SparkSession, df: DataFrame, layer: str, name: str, partition_by=None) -> DataFrame:
    return publish(df, new_warehouse(spark, name), layer, name, partition_by)


# ---------------------------------------------------------------- silver


def stage_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the silver staged listings."""
    return _publish(spark, staged_listings(spark, source_dir), "silver", "stg_listings")


def stage_census(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the silver staged census."""
    return _publish(spark, staged_census(spark, source_dir), "silver", "stg_census")


def stage_lga_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the silver staged LGA codes."""
    return _publish(spark, staged_codes(spark, source_dir), "silver", "stg_lga_codes")


def stage_lga_suburbs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the silver staged suburb map."""
    return _publish(spark, staged_suburbs(spark, source_dir), "silver", "stg_lga_suburb")


def standardize_scrape_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.standardize_scrape_dates(read_table(spark, source_dir, "listing_scrapes"))


def fill_listing_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.fill_listing_defaults(staged_listings(spark, source_dir))


def latest_listing_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return listing_months(spark, source_dir)


def latest_listing_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.latest_listing_overall(staged_listings(spark, source_dir))


def estimate_listing_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    return months_with_revenue(spark, source_dir).select(
        "listing_id",
        "month_year",
        "has_availability",
        "availability_30",
        "price_per_night",
        "booked_nights",
        "estimated_revenue",
    )


# ---------------------------------------------------------------- gold models


def build_listing_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the gold listing dimension."""
    return _publish(spark, models.listing_dimension(listing_months(spark, source_dir)), "gold", "dim_listings")


def build_lga_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return the gold area profile."""
    return _publish(spark, lga_profile(spark, source_dir), "gold", "dim_lga_profile")


def build_listing_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the gold fact partitioned by month and return it."""
    return _publish(spark, listing_fact(spark, source_dir), "gold", "fact", partition_by=["month_year"])


# ---------------------------------------------------------------- gold marts


def neighbourhood_monthly_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the area-by-month mart."""
    return _publish(spark, marts.neighbourhood_mart(listing_fact(spark, source_dir)), "gold", "dm_listing_neighbourhood")


def property_type_monthly_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the property-type mart."""
    return _publish(spark, marts.property_type_mart(listing_fact(spark, source_dir)), "gold", "dm_property_type")


def host_neighbourhood_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish and return the host-by-area mart."""
    return _publish(spark, marts.host_mart(listing_fact(spark, source_dir)), "gold", "dm_host_neighbourhood")


def revenue_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare the monthly revenue totals of the three marts built from one fact."""
    fact = listing_fact(spark, source_dir)
    return marts.revenue_reconciliation(marts.neighbourhood_mart(fact), marts.property_type_mart(fact), marts.host_mart(fact))


# ---------------------------------------------------------------- market reports


def fact_with_previous_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact with each listing's price and review count from the calendar month before.

    The previous values come from a window over each listing's own months,
    before the lookups are joined, so no second join of large tables is
    needed.
    """
    values = ["price_per_night", "number_of_reviews"]
    months = analytics.with_previous_listing_month(listing_months(spark, source_dir), values)
    return models.listing_fact(
        models.with_revenue(months),
        staged_suburbs(spark, source_dir),
        lga_profile(spark, source_dir),
        keep=tuple(f"prev_{v}" for v in values),
    )


def lga_month_over_month_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lga_month_over_month_growth(marts.neighbourhood_mart(listing_fact(spark, source_dir)))


def occupancy_by_area_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.occupancy_by_area(listing_fact(spark, source_dir))


def top_occupancy_areas(spark: SparkSession, source_dir: str, k: int = 5) -> DataFrame:
    return analytics.top_occupancy_areas(analytics.occupancy_by_area(listing_fact(spark, source_dir)), k)


def property_type_trends(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.property_type_trends(listing_fact(spark, source_dir))


def fastest_price_growth_types(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    return analytics.fastest_price_growth_types(listing_fact(spark, source_dir), k)


def host_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.host_performance(months_with_revenue(spark, source_dir))


def host_revenue_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.host_revenue_consistency(months_with_revenue(spark, source_dir))


def area_demographics_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.area_demographics_rollup(listing_fact(spark, source_dir))


def price_census_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_census_correlation(listing_fact(spark, source_dir))


def review_score_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_score_trend(listing_fact(spark, source_dir))


def approx_median_price_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_median_price_by_lga(listing_fact(spark, source_dir))


def approx_distinct_hosts_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_distinct_hosts_by_lga(listing_fact(spark, source_dir))


def approx_price_quantiles_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.approx_price_quantiles_city(listing_months(spark, source_dir))


def monthly_city_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.monthly_city_summary(months_with_revenue(spark, source_dir))


def room_type_mix_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.room_type_mix_by_lga(listing_fact(spark, source_dir))


def price_change_rate_by_area(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_change_rate_by_area(fact_with_previous_month(spark, source_dir))


def review_activity_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.review_activity_growth(fact_with_previous_month(spark, source_dir))


def host_concentration_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.host_concentration_by_lga(listing_fact(spark, source_dir))


def host_portfolio_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.host_portfolio_monthly(listing_months(spark, source_dir))


def superhost_status_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.superhost_status_changes(listing_months(spark, source_dir))


def price_band_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.price_band_distribution(listing_fact(spark, source_dir))


def lga_price_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.lga_price_percentiles(listing_fact(spark, source_dir))


def price_outlier_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prices outside their area-month's fences.

    The prices are stored first: the fences, their size check and the
    comparison all read them, and the fact is computed once.
    """
    columns = ["listing_id", "month_year", "lga_name", "has_availability", "price_per_night"]
    prices = _publish(spark, listing_fact(spark, source_dir).select(*columns), "gold", "listing_prices")
    return analytics.price_outlier_flags(prices)


def month_bounds(months: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last month of the data: one aggregated row to the driver."""
    row = months.agg(F.min("month_year"), F.max("month_year")).collect()[0]
    return row[0], row[1]


def listing_churn_by_lga(spark: SparkSession, source_dir: str) -> DataFrame:
    """Churn for every month after the first month of data, through the last."""
    first, last = month_bounds(staged_listings(spark, source_dir).select("month_year"))
    fact = listing_fact(spark, source_dir)
    if first is None:
        return analytics.listing_churn_by_lga(fact.where(F.lit(False)), "1970-01-01", "1970-01-01")
    second = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return analytics.listing_churn_by_lga(fact, second.isoformat(), last.isoformat())


def listing_presence_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.listing_presence_gaps(listing_months(spark, source_dir))


def suburb_price_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.suburb_price_trend(listing_fact(spark, source_dir))


def host_rating_consistency(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.host_rating_consistency(listing_months(spark, source_dir))


def host_pricing_dynamics(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.host_pricing_dynamics(listing_months(spark, source_dir))


def host_listing_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price changes of each host's lasting listings, apart from changes of its portfolio."""
    return analytics.host_listing_price_index(listing_months(spark, source_dir))


def review_sentiment_tracking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sentiment of guest reviews per area and month, from the words they use."""
    staged = staged_listings(spark, source_dir)
    return analytics.review_sentiment(
        read_table(spark, source_dir, "guest_reviews"),
        read_table(spark, source_dir, "sentiment_words"),
        models.latest_listing_overall(staged),
        staged_suburbs(spark, source_dir),
    )


def property_type_occupancy_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Occupancy per property type and month, with its change from the month before."""
    return analytics.property_type_occupancy_trend(listing_fact(spark, source_dir))


def suburb_occupancy_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    return analytics.suburb_occupancy_trend(listing_fact(spark, source_dir))


def shared_hosts_by_area(
    spark: SparkSession,
    source_dir: str,
    first_month: str = "2020-07-01",
    last_month: str = "2020-12-01",
    table_root: str | None = None,
) -> DataFrame:
    """Estimated hosts that two areas have in common over a range of months.

    With the ``table_root`` of an earlier run its stored summaries answer, and
    no listing is read.
    """
    if table_root is None:
        summaries = _publish(spark, shared_hosts.host_summaries(listing_fact(spark, source_dir)), "gold", "host_summaries")
    else:
        summaries = spark.read.parquet(table_path(table_root, "gold", "host_summaries"))
    return shared_hosts.shared_hosts(summaries, first_month, last_month)


def area_price_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Months in which an area's price level for a property type shifted lastingly."""
    return price_breaks.area_price_breaks(listing_fact(spark, source_dir))


def comparable_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each listing's nightly price beside the ten nearest similar listings of its month."""
    positions = location.listing_positions(read_table(spark, source_dir, "listing_scrapes"))
    placed = comparables.priced_places(listing_months(spark, source_dir), positions)
    return comparables.comparable_listings(_publish(spark, placed, "work", "priced_places"))


def match_misspelt_suburbs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Mapped suburbs that the unmapped suburb names of listings most likely mean."""
    suburbs = staged_suburbs(spark, source_dir)
    unmapped = reports.unmapped_suburb_report(listing_months(spark, source_dir), suburbs)
    # Stored: the names are read twice, and counting them takes all listing rows.
    return location.match_misspelt_suburbs(_publish(spark, unmapped, "work", "unmapped_suburbs"), suburbs)


def locate_unmapped_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The closest mapped suburb of each listing that the suburb map cannot place."""
    raw = read_table(spark, source_dir, "listing_scrapes")
    latest = models.latest_listing_overall(staging.stage_listings(raw))
    return location.locate_unmapped_listings(raw, latest, staged_suburbs(spark, source_dir))


def price_drivers(spark: SparkSession, source_dir: str) -> DataFrame:
    """What capacity, room type, area, month and each amenity add to the nightly price."""
    raw = read_table(spark, source_dir, "listing_scrapes")
    amenities = pricing.listing_month_amenities(raw, F.col("LISTING_ID").cast("bigint"), source_month("SOURCE_FILE"))
    rows = pricing.priced_traits(listing_fact(spark, source_dir), amenities)
    return pricing.price_drivers(_publish(spark, rows, "work", "priced_traits"))


def mart_revision_history(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Republish the area mart after every delivery and return the log of revised figures.

    With the ``table_root`` of earlier runs only newer deliveries are applied.
    """
    return revisions.mart_revision_history(
        read_table(spark, source_dir, "listing_scrapes"),
        staged_suburbs(spark, source_dir),
        lga_profile(spark, source_dir),
        table_root or new_warehouse(spark, "mart_revisions"),
    )


# ---------------------------------------------------------------- checks and load reports


def duplicate_key_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_key_report(staged_listings(spark, source_dir))


def duplicate_scrape_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.duplicate_scrape_report(read_table(spark, source_dir, "listing_scrapes"))


def null_value_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.null_value_report(staged_listings(spark, source_dir))


def late_arrival_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.late_arrival_report(read_table(spark, source_dir, "listing_scrapes"))


def unmapped_suburb_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.unmapped_suburb_report(listing_months(spark, source_dir), staged_suburbs(spark, source_dir))


def ambiguous_suburb_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.ambiguous_suburb_mapping(staged_suburbs(spark, source_dir))


def census_coverage_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.census_coverage_gaps(
        read_table(spark, source_dir, "lga_codes"),
        read_table(spark, source_dir, "census_g01"),
        read_table(spark, source_dir, "census_g02"),
    )


def discover_table_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keys and dependencies that the staged tables obey, with their exceptions."""
    tables = {
        "stg_listings": stage_listings(spark, source_dir),
        "stg_census": stage_census(spark, source_dir),
        "stg_lga_codes": stage_lga_codes(spark, source_dir),
        "stg_lga_suburb": stage_lga_suburbs(spark, source_dir),
    }
    return reduce(DataFrame.unionByName, [discover_rules(df, name) for name, df in tables.items()])


def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the declared checks and store the report as a gold table.

    The staged listings, the listing-months and the fact are written once
    and the checks read those tables, so the raw extracts are cleaned and
    deduplicated once rather than once per check.
    """
    root = new_warehouse(spark, "quality")
    staged = publish(staged_listings(spark, source_dir), root, "silver", "stg_listings")
    months = publish(models.listing_months(staged), root, "silver", "listing_months")
    profile = lga_profile(spark, source_dir)
    tables = {
        "stg_listings": staged,
        "stg_census": staged_census(spark, source_dir),
        "stg_lga_codes": staged_codes(spark, source_dir),
        "stg_lga_suburb": staged_suburbs(spark, source_dir),
        "dim_lga_profile": profile,
        "dim_listings": models.listing_dimension(months),
        "fact": models.listing_fact(models.with_revenue(months), staged_suburbs(spark, source_dir), profile),
    }
    return publish(run_checks(tables, DECLARED_CHECKS), root, "gold", "quality_report")


def quarantine_bad_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write clean rows to silver and flagged rows with reasons to a quarantine table; return the flagged."""
    raw = read_table(spark, source_dir, "listing_scrapes")
    flagged = reports.flagged_listings(raw, staging.staged_listing_columns(raw), staged_suburbs(spark, source_dir))
    root = new_warehouse(spark, "quarantine")
    clean, held = reports.quarantine_split(publish(flagged, root, "work", "flagged_listings"))
    publish(clean, root, "silver", "stg_listings_clean")
    return publish(held, root, "silver", "listings_quarantine")


# ---------------------------------------------------------------- histories

LISTING_HISTORY_COLUMNS = (
    "listing_id", "month_year", "price_per_night", "review_scores_rating", "room_type",
    "scd_id", "updated_at", "valid_from", "valid_to",
)


def listing_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.listing_history_backfill(listing_months(spark, source_dir))


def listing_history_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the listing history in one pass and write it as a new table version."""
    table = VersionedTable(spark, new_warehouse(spark, "listing_history") + "/silver/listings_snapshot")
    return table.write(listing_history(spark, source_dir), note="backfill")


def listing_history_monthly_apply(spark: SparkSession, source_dir: str, table_root: str | None = None) -> DataFrame:
    """Build the listing history month by month, one table version per merge step.

    Passing the ``table_root`` of an interrupted run resumes it from its
    newest complete version.
    """
    root = table_root or new_warehouse(spark, "listing_history") + "/silver/listings_snapshot"
    # Written once, partitioned by month, so that each step reads only its month.
    months = publish(listing_months(spark, source_dir), root, "work", "listing_months", partition_by=["month_year"])
    month_list = [r[0] for r in months.select("month_year").distinct().orderBy("month_year").collect() if r[0]]
    return history.listing_history_monthly(months, VersionedTable(spark, root), month_list)


def scd2_merge_step(
    spark: SparkSession,
    source_dir: str,
    history_through: str = "2020-12-01",
    batch_month: str = "2021-01-01",
    as_of: str = "2021-01-01 00:00:00",
) -> DataFrame:
    """Apply one month's listing-months to the history built through the month before."""
    root = new_warehouse(spark, "listing_merge")
    months = publish(listing_months(spark, source_dir), root, "work", "listing_months")
    table = VersionedTable(spark, root + "/silver/listings_snapshot")
    before = table.write(
        history.listing_history_backfill(months.where(F.col("month_year") <= F.lit(history_through).cast("date"))),
        note="history",
    )
    batch = months.where(F.col("month_year") == F.lit(batch_month).cast("date")).select(*staging.STAGED_LISTING_COLUMNS)
    after = table.write(scd2.merge(before, batch, history.LISTING_KEY, history.LISTING_CHECKED, as_of), note=as_of)
    return after.select(
        "listing_id", "month_year", "price_per_night", "review_scores_rating", "room_type", "number_of_reviews",
        "scd_id", "updated_at", "valid_from", "valid_to",
    )


def census_history_snapshot(
    spark: SparkSession, source_dir: str, as_of: str = "2021-05-01 00:00:00", table_root: str | None = None
) -> DataFrame:
    """Snapshot the staged census into its history table and return the history.

    With the ``table_root`` of earlier runs the history continues from its
    newest version.
    """
    table = VersionedTable(spark, (table_root or new_warehouse(spark, "census_history")) + "/silver/census_snapshot")
    return table.write(history.census_snapshot(table.latest(), staged_census(spark, source_dir), as_of), note=as_of)


def suburb_history_snapshot(
    spark: SparkSession, source_dir: str, as_of: str = "2021-05-01 00:00:00", table_root: str | None = None
) -> DataFrame:
    """Snapshot the suburb map; suburbs that cannot be keyed go to a quarantine table.

    With the ``table_root`` of earlier runs the history continues from its
    newest version.
    """
    root = table_root or new_warehouse(spark, "suburb_history")
    accepted, rejected = history.split_suburb_batch(staged_suburbs(spark, source_dir))
    publish(rejected, root, "silver", "lga_suburb_rejected")
    table = VersionedTable(spark, root + "/silver/lga_suburb_snapshot")
    return table.write(history.suburb_snapshot(table.latest(), accepted, as_of), note=as_of)


def listing_version_as_of(spark: SparkSession, source_dir: str, t: str = "2020-10-01 00:00:00") -> DataFrame:
    return history.listing_version_as_of(listing_history(spark, source_dir), t)


def point_in_time_listing_join(spark: SparkSession, source_dir: str) -> DataFrame:
    months = _publish(spark, listing_months(spark, source_dir), "work", "listing_months")
    return history.point_in_time_join(months, history.listing_history_backfill(months))


def listing_price_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.listing_price_changes(listing_history(spark, source_dir))
