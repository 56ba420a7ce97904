"""Silver layer: typed, cleaned copies of the raw tables.

Each function is one projection over its input (plus one small join for the
census), so Spark fuses it into the scan's code-generated stage and prunes
every raw column it does not read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.functions import (
    normalize_key,
    null_if_token,
    parse_cents,
    parse_money,
    parse_scrape_date,
    parse_whole_number,
    source_month,
    strip_code_prefix,
)

STAGED_LISTING_COLUMNS = (
    "listing_id",
    "month_year",
    "scraped_date",
    "host_id",
    "host_name",
    "host_is_superhost",
    "suburb_name",
    "property_type",
    "room_type",
    "accommodates",
    "price_per_night",
    "has_availability",
    "availability_30",
    "number_of_reviews",
    "review_scores_rating",
)

# The delivered columns that the staged ones derive from.
RAW_LISTING_COLUMNS = (
    "LISTING_ID",
    "SOURCE_FILE",
    "SCRAPED_DATE",
    "HOST_ID",
    "HOST_NAME",
    "HOST_IS_SUPERHOST",
    "LISTING_NEIGHBOURHOOD",
    "PROPERTY_TYPE",
    "ROOM_TYPE",
    "ACCOMMODATES",
    "PRICE",
    "HAS_AVAILABILITY",
    "AVAILABILITY_30",
    "NUMBER_OF_REVIEWS",
    "REVIEW_SCORES_RATING",
)

CENSUS_COLUMNS = (
    "lga_code",
    "total_population",
    "pop_age_25_34",
    "pop_age_35_44",
    "high_school_graduates",
    "median_age",
    "median_household_income",
    "median_rent_weekly",
    "avg_household_size",
)


def _text(c: str):
    return null_if_token(F.col(c).cast("string"))


def staged_listing_columns(raw: DataFrame) -> list:
    """The staged listing columns as expressions over a raw listing frame."""
    return [
        F.col("LISTING_ID").cast("bigint").alias("listing_id"),
        source_month("SOURCE_FILE").alias("month_year"),
        parse_scrape_date("SCRAPED_DATE").alias("scraped_date"),
        F.col("HOST_ID").cast("bigint").alias("host_id"),
        _text("HOST_NAME").alias("host_name"),
        _text("HOST_IS_SUPERHOST").alias("host_is_superhost"),
        normalize_key(_text("LISTING_NEIGHBOURHOOD")).alias("suburb_name"),
        _text("PROPERTY_TYPE").alias("property_type"),
        _text("ROOM_TYPE").alias("room_type"),
        parse_whole_number("ACCOMMODATES").alias("accommodates"),
        parse_money("PRICE").alias("price_per_night"),
        _text("HAS_AVAILABILITY").alias("has_availability"),
        parse_whole_number("AVAILABILITY_30").alias("availability_30"),
        parse_whole_number("NUMBER_OF_REVIEWS").alias("number_of_reviews"),
        parse_cents("REVIEW_SCORES_RATING").alias("review_scores_rating"),
    ]


def stage_listings(raw: DataFrame) -> DataFrame:
    """One typed row per raw listing row, repeats kept, tagged with its file's month.

    Empty text and null tokens become NULL; prices lose ``$`` and ``,``;
    scrape dates accept ISO, ISO timestamp and day-first forms; suburb names
    are trimmed and lower-cased for joining.
    """
    return raw.select(*staged_listing_columns(raw))


def stage_lga_codes(raw: DataFrame) -> DataFrame:
    """LGA code list with an integer code and the name exactly as delivered."""
    return raw.select(
        F.col("LGA_CODE").cast("string").try_cast("int").alias("lga_code"),
        F.col("LGA_NAME").cast("string").alias("lga_name"),
    )


def stage_lga_suburbs(raw: DataFrame) -> DataFrame:
    """Suburb-to-LGA map with both names trimmed of spaces and lower-cased."""
    return raw.select(
        normalize_key(F.col("LGA_NAME").cast("string")).alias("lga_name"),
        normalize_key(F.col("SUBURB_NAME").cast("string")).alias("suburb_name"),
    )


def stage_census(g01: DataFrame, g02: DataFrame) -> DataFrame:
    """Both census tables joined on the integer area code; codes in one table only drop."""
    people = g01.select(
        strip_code_prefix("LGA_CODE_2016").alias("lga_code"),
        F.col("TOT_P_P").cast("bigint").alias("total_population"),
        F.col("AGE_25_34_YR_P").cast("bigint").alias("pop_age_25_34"),
        F.col("AGE_35_44_YR_P").cast("bigint").alias("pop_age_35_44"),
        F.col("HIGH_YR_SCHL_COMP_YR_12_EQ_P").cast("bigint").alias("high_school_graduates"),
    )
    medians = g02.select(
        strip_code_prefix("LGA_CODE_2016").alias("lga_code"),
        F.col("MEDIAN_AGE_PERSONS").cast("bigint").alias("median_age"),
        F.col("MEDIAN_TOT_HHD_INC_WEEKLY").cast("bigint").alias("median_household_income"),
        F.col("MEDIAN_RENT_WEEKLY").cast("bigint").alias("median_rent_weekly"),
        F.col("AVERAGE_HOUSEHOLD_SIZE").cast("double").alias("avg_household_size"),
    )
    return people.join(medians, "lga_code", "inner").select(*CENSUS_COLUMNS)


def fill_listing_defaults(staged: DataFrame) -> DataFrame:
    """Fill missing review counts with 0 and superhost flags with ``f``.

    Price and rating are never filled: a missing price is not a free night.
    """
    return staged.select(
        "listing_id",
        "month_year",
        "scraped_date",
        F.coalesce("host_is_superhost", F.lit("f")).alias("host_is_superhost"),
        F.coalesce("number_of_reviews", F.lit(0)).alias("number_of_reviews"),
        "price_per_night",
        "review_scores_rating",
    )


def standardize_scrape_dates(raw: DataFrame) -> DataFrame:
    """Each distinct scrape-date text beside the date it parses to."""
    return (
        raw.select(F.col("SCRAPED_DATE").alias("raw_text"))
        .where(F.col("raw_text").isNotNull())
        .distinct()
        .select("raw_text", parse_scrape_date("raw_text").alias("scraped_date"))
    )
