"""Hand-worked cases for the cleaning expressions and the staged listing row."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stayscope.functions import (
    is_active,
    normalize_key,
    null_if_token,
    parse_money,
    parse_scrape_date,
    parse_whole_number,
    source_month,
    strip_code_prefix,
)
from stayscope.plans.staging import STAGED_LISTING_COLUMNS, stage_listings


def column(spark, values, expr, type_name="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {type_name}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_key_trims_spaces_only(spark):
    assert column(spark, ["  North Cove  ", "North Cove\t", None], normalize_key) == ["north cove", "north cove\t", None]


def test_parse_money(spark):
    values = ["$1,050.00", "85", "$85", "$", "", None, "on request", "NA", "171.365"]
    expected = [Decimal("1050.00"), Decimal("85.00"), Decimal("85.00"), None, None, None, None, None, Decimal("171.37")]
    assert column(spark, values, parse_money) == expected


def test_parse_whole_number(spark):
    assert column(spark, ["3.00000000001", "2147483647", "99999999999999"], parse_whole_number) == [None, 2147483647, None]
    assert column(spark, ["3", "3.0", "3.5", "", "NA", "x", None], parse_whole_number) == [3, 3, None, None, None, None, None]


def test_strip_code_prefix(spark):
    assert column(spark, ["LGA10003", "10003", "LGAx"], strip_code_prefix) == [10003, 10003, None]


def test_scrape_dates_take_the_first_format_that_reads(spark):
    values = ["2020-05-13", "13/5/2020", "31/02/2020", "2021-01-12 00:25:58", "2020-5-13", " 2020-05-13", "NA", None]
    d = dt.date
    expected = [d(2020, 5, 13), d(2020, 5, 13), None, d(2021, 1, 12), None, None, None, None]
    assert column(spark, values, parse_scrape_date) == expected


def test_source_month_comes_from_the_file_name(spark):
    values = ["listings/05_2020.csv", "listings/05_2020_r2.csv", "06_2020.csv", "listings/notes.csv", "13_2020.csv"]
    d = dt.date
    assert column(spark, values, source_month) == [d(2020, 5, 1), d(2020, 5, 1), d(2020, 6, 1), None, None]


def test_active_only_for_exact_t(spark):
    assert column(spark, ["t", "T", "true", "f", None], is_active) == [True, False, False, False, False]


def test_null_tokens(spark):
    values = ["NA", "N/A", "null", "NULL", "", " NA", "nan", "ok"]
    assert column(spark, values, null_if_token) == [None, None, None, None, None, " NA", None, "ok"]


def test_staged_listing_row(spark):
    # Made-up raw listing rows for the test.
    raw = spark.createDataFrame(
        [
            (101, "2020-06-02", 7, "Host 7", "f", " North Cove\t", "Apartment", "Private room", "3.0",
             "$1,050.00", "t", "12", "NA", "96.0", "listings/05_2020.csv"),
            (102, "", None, "NA", None, None, None, None, "NA", "free", None, "", "", "", "listings/07_2020_r2.csv"),
        ],
        "LISTING_ID bigint, SCRAPED_DATE string, HOST_ID bigint, HOST_NAME string, HOST_IS_SUPERHOST string, "
        "LISTING_NEIGHBOURHOOD string, PROPERTY_TYPE string, ROOM_TYPE string, ACCOMMODATES string, PRICE string, "
        "HAS_AVAILABILITY string, AVAILABILITY_30 string, NUMBER_OF_REVIEWS string, REVIEW_SCORES_RATING string, "
        "SOURCE_FILE string",
    )
    rows = stage_listings(raw).collect()
    assert tuple(stage_listings(raw).columns) == STAGED_LISTING_COLUMNS
    first, second = sorted(rows, key=lambda r: r.listing_id)
    assert first.month_year == dt.date(2020, 5, 1)
    assert first.scraped_date == dt.date(2020, 6, 2)
    assert first.suburb_name == "north cove\t"
    assert first.accommodates == 3
    assert first.price_per_night == Decimal("1050.00")
    assert first.number_of_reviews is None
    assert first.review_scores_rating == Decimal("96.00")
    assert second.month_year == dt.date(2020, 7, 1)
    assert second.scraped_date is None and second.host_name is None and second.price_per_night is None
