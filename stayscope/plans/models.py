"""Gold models: listing-months, revenue, the listing dimension, the area profile and the fact.

The fact is the large side of every mart. It is built from one shuffle (the
listing-month deduplication, keyed by listing) and two joins against the
small suburb map and area profile. Those are broadcast after their row count
is checked against a bound, and joined by sort-merge above it; they are
reference tables of suburbs and areas, so the broadcast does not grow with
the listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions import is_active, normalize_key
from stayscope.operators.dedup import latest_per_key
from stayscope.operators.joins import DEFAULT_BROADCAST_ROWS, bounded_broadcasts
from stayscope.plans.staging import STAGED_LISTING_COLUMNS

# Tie-break order for choosing the latest scrape of a listing in a month.
LATEST_SCRAPE_ORDER = (
    "scraped_date",
    "price_per_night",
    "has_availability",
    "availability_30",
    "number_of_reviews",
)

# Nights in the availability window the revenue estimate covers.
WINDOW_NIGHTS = 30

LISTING_DIMENSION_COLUMNS = (
    "listing_id",
    "month_year",
    "host_id",
    "host_name",
    "room_type",
    "property_type",
    "suburb_name",
    "accommodates",
    "price_per_night",
)

PROFILE_COLUMNS = (
    "lga_code",
    "lga_name",
    "total_population",
    "median_household_income",
    "pop_age_25_34",
    "pop_age_35_44",
    "avg_household_size",
)

FACT_COLUMNS = (
    *STAGED_LISTING_COLUMNS,
    "booked_nights",
    "estimated_revenue",
    "lga_name",
    "lga_code",
    "total_population",
    "median_household_income",
    "pop_age_25_34",
)


def listing_months(staged: DataFrame) -> DataFrame:
    """One staged row per listing and month: the latest scrape, ties broken by a fixed order.

    Spark keeps only the first row of each listing and month inside every
    input task before the shuffle, so even a group of copies holding a third
    of all rows reaches the shuffle as one row per task.
    """
    ordered = [c for c in STAGED_LISTING_COLUMNS if c not in ("listing_id", "month_year")]
    order = list(LATEST_SCRAPE_ORDER) + [c for c in ordered if c not in LATEST_SCRAPE_ORDER]
    return latest_per_key(staged.select(*STAGED_LISTING_COLUMNS), ["listing_id", "month_year"], order)


def latest_listing_overall(staged: DataFrame) -> DataFrame:
    """The newest staged row of each listing across all months."""
    rest = [c for c in STAGED_LISTING_COLUMNS if c not in ("listing_id", "month_year")]
    order = ["month_year", *LATEST_SCRAPE_ORDER] + [c for c in rest if c not in LATEST_SCRAPE_ORDER]
    return latest_per_key(staged.select(*STAGED_LISTING_COLUMNS), ["listing_id"], order)


def booked_nights(active, availability_30) -> F.Column:
    return F.when(active, F.lit(WINDOW_NIGHTS) - availability_30).otherwise(F.lit(0)).cast("int")


def with_revenue(months: DataFrame) -> DataFrame:
    """Add booked nights and estimated monthly revenue.

    An active listing (flag exactly ``t``) books the nights of the next 30
    that are not free, and earns them at its nightly price; either input
    missing gives NULL. Inactive listings book and earn 0. Nights the host
    blocked count as booked, as the availability figure cannot tell them
    apart.
    """
    active = is_active("has_availability")
    nights = booked_nights(active, F.col("availability_30"))
    revenue = F.when(active, nights * F.col("price_per_night")).otherwise(F.lit(0))
    return months.withColumn("booked_nights", nights).withColumn(
        "estimated_revenue", revenue.cast("decimal(38,2)")
    )


def listing_dimension(months: DataFrame) -> DataFrame:
    """Listing attributes per listing and month."""
    return months.select(*LISTING_DIMENSION_COLUMNS)


def lga_profile(codes: DataFrame, census: DataFrame) -> DataFrame:
    """Every staged code row with its census measures; codes without census keep NULLs."""
    measures = census.select(
        "lga_code",
        "total_population",
        "median_household_income",
        "pop_age_25_34",
        "pop_age_35_44",
        "avg_household_size",
    )
    return codes.join(measures, "lga_code", "left").select(*PROFILE_COLUMNS)


def listing_fact(
    months_with_revenue: DataFrame,
    suburbs: DataFrame,
    profile: DataFrame,
    keep: tuple[str, ...] = (),
    broadcast_rows: int | None = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Listing-months mapped through their suburb to an LGA and its census profile.

    Inner joins: listings with a NULL or unmapped suburb, or whose area has
    no profile row, drop out; a suburb mapped to two areas, or a repeated
    profile code, multiplies rows, exactly as the lookups say. Columns named
    in ``keep`` are carried through after the fact's own columns. With
    ``broadcast_rows=None`` the caller has already sized (and marked) the
    lookups.
    """
    suburb_map = suburbs.where(F.col("suburb_name").isNotNull() & F.col("lga_name").isNotNull()).select(
        "suburb_name", "lga_name"
    )
    areas = profile.select(
        normalize_key("lga_name").alias("lga_key"),
        "lga_code",
        "total_population",
        "median_household_income",
        "pop_age_25_34",
    ).where(F.col("lga_key").isNotNull())
    # Both lookups are bounded by the number of suburbs and areas, not by
    # listings; each is broadcast once its row count is checked.
    if broadcast_rows is not None:
        suburb_map, areas = bounded_broadcasts(suburb_map, areas, max_rows=broadcast_rows)
    mapped = months_with_revenue.join(suburb_map, "suburb_name", "inner")
    return mapped.join(areas, mapped["lga_name"] == areas["lga_key"], "inner").select(*FACT_COLUMNS, *keep)
