"""Reports over a few made-up rows whose results are worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from stayscope.plans import analytics, reports


def month(number: int) -> dt.date:
    return dt.date(2020, number, 1)


def test_repeated_rows_tell_null_from_empty_and_columns_apart(spark):
    rows = [
        ("a.csv", 1, "x", None),
        ("a.csv", 1, "x", None),
        ("a.csv", 1, "x", ""),
        ("a.csv", 1, None, "x"),
        ("a.csv", 2, "y", "y"),
        ("a.csv", 2, "y", "y"),
        ("b.csv", 1, 'x","B":"', None),
        ("b.csv", None, "z", None),
        ("b.csv", None, "w", None),
    ]
    raw = spark.createDataFrame(rows, "SOURCE_FILE string, LISTING_ID bigint, A string, B string")
    report = {tuple(r) for r in reports.duplicate_scrape_report(raw).collect()}
    assert report == {("a.csv", 6, 2, 1), ("b.csv", 3, 0, 0)}


def test_late_arrivals_count_from_the_first_delivery_of_the_month(spark):
    first, late = dt.datetime(2020, 5, 20, 8), dt.datetime(2020, 6, 3, 23, 59)
    rows = [
        ("listings/05_2020.csv", 1, first),
        ("listings/05_2020.csv", 2, first),
        ("listings/05_2020.csv", 2, first),
        ("listings/05_2020_r2.csv", 2, late),
        ("listings/05_2020_r2.csv", 3, late),
        ("listings/05_2020_r2.csv", 3, late),
        ("listings/06_2020.csv", 3, late),
    ]
    raw = spark.createDataFrame(rows, "SOURCE_FILE string, LISTING_ID bigint, INGESTED_AT timestamp")
    report = {tuple(r) for r in reports.late_arrival_report(raw).collect()}
    assert report == {(month(5), 6, 3, 1, 2), (month(6), 1, 0, 0, -28)}


def test_churn_compares_calendar_months(spark):
    rows = [("A", 1, month(5)), ("A", 1, month(5)), ("A", 2, month(5)), ("A", 2, month(6)), ("A", 3, month(6)), ("A", 3, month(8))]
    fact = spark.createDataFrame(rows, "lga_name string, listing_id bigint, month_year date")
    report = {tuple(r) for r in analytics.listing_churn_by_lga(fact, "2020-06-01", "2020-08-01").collect()}
    assert report == {("A", month(6), 1, 1, 1), ("A", month(7), 0, 0, 2), ("A", month(8), 1, 0, 0)}


def test_host_price_index_follows_shared_listings(spark):
    rows = [
        (7, month(5), 1, 100),
        (7, month(5), 2, 50),
        # June is missing; listing 1 stays, listing 3 is new.
        (7, month(7), 1, 110),
        (7, month(7), 3, 200),
        # Nothing is shared with July, so a new chain starts.
        (7, month(8), 4, 80),
        # Listing 1 is back, but August lacks it.
        (7, month(9), 4, 40),
        (7, month(9), 1, 100),
        (7, month(9), 5, None),
        (None, month(5), 9, 10),
        (8, month(5), 10, 0),
    ]
    months = spark.createDataFrame(rows, "host_id bigint, month_year date, listing_id bigint, price int").selectExpr(
        "host_id", "month_year", "listing_id", "cast(price as decimal(18,2)) price_per_night"
    )
    report = analytics.host_listing_price_index(months).orderBy("month_year").collect()
    assert [tuple(r)[:5] for r in report] == [
        (7, month(5), 2, 0, month(5)),
        (7, month(7), 2, 1, month(5)),
        (7, month(8), 1, 0, month(8)),
        (7, month(9), 2, 1, month(8)),
    ]
    assert [r.price_index for r in report] == pytest.approx([100, 110, 100, 50])
    assert [r.avg_price for r in report] == pytest.approx([75, 155, 80, 70])
    assert [r.avg_price_index for r in report] == pytest.approx([100, 155 / 0.75, 100, 87.5])
