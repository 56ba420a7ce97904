"""Hand-worked area mart and listing history, and properties of the type-2 operators."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.operators import scd2
from stayscope.plans import analytics, history, marts, models
from stayscope.plans.staging import STAGED_LISTING_COLUMNS
from tests.compare import assert_same_rows, spark_rows

LISTING_SCHEMA = (
    "listing_id bigint, month_year date, scraped_date date, host_id bigint, host_name string, "
    "host_is_superhost string, suburb_name string, property_type string, room_type string, accommodates int, "
    "price_per_night decimal(18,2), has_availability string, availability_30 int, number_of_reviews int, "
    "review_scores_rating decimal(18,2)"
)


def listing(listing_id, month, flag, price, availability, rating=None, reviews=0, room="Private room"):
    return (
        listing_id, month, month, 1, "Host", "f", "north cove", "Apartment", room, 2,
        None if price is None else Decimal(price), flag, availability, reviews,
        None if rating is None else Decimal(rating),
    )


def test_area_mart_hand_worked(spark):
    may, jul = dt.date(2020, 5, 1), dt.date(2020, 7, 1)
    months = spark.createDataFrame(
        [
            listing(1, may, "t", "100", 20),
            listing(2, may, "t", "250", 28),
            listing(3, may, "f", "900", 0),
            listing(4, may, "t", None, 10),
            listing(1, jul, "f", "120", 0),
        ],
        LISTING_SCHEMA,
    )
    fact = models.with_revenue(months).withColumn("lga_name", F.lit("north"))
    mart = {r.month_year: r for r in marts.neighbourhood_mart(fact).collect()}
    m = mart[may]
    assert (m.total_listings, m.active_listings, m.min_price, m.max_price) == (4, 3, Decimal("100.00"), Decimal("250.00"))
    assert (m.avg_price, m.median_price, m.total_estimated_revenue) == (175.0, 175.0, Decimal("1500.00"))
    assert (m.active_listing_rate, m.rev_per_active_listing, m.prev_month_active_listings) == (75.0, 500.0, None)
    j = mart[jul]
    assert (j.total_listings, j.active_listings, j.min_price, j.median_price) == (1, 0, None, None)
    assert (j.total_estimated_revenue, j.active_listing_rate, j.rev_per_active_listing) == (Decimal("0.00"), 0.0, None)
    assert j.prev_month_active_listings == 3
    growth = {r.month_year: r for r in analytics.lga_month_over_month_growth(marts.neighbourhood_mart(fact)).collect()}
    assert growth[jul].active_listings_growth_pct is None


def history_months(spark):
    d = dt.date
    return spark.createDataFrame(
        [
            listing(1, d(2020, 5, 1), "t", "100", 1, None, 0),
            listing(1, d(2020, 6, 1), "t", "100", 1, None, 1),
            listing(1, d(2020, 7, 1), "t", "100", 1, "90", 2),
            listing(1, d(2020, 9, 1), "t", "120", 1, "90", 2),
            listing(1, d(2020, 10, 1), "t", "100", 1, "90", 2),
            listing(2, d(2020, 6, 1), "t", None, 1, None, 5),
            listing(2, d(2020, 7, 1), "t", None, 1, None, 6),
        ],
        LISTING_SCHEMA,
    )


def test_listing_history_hand_worked(spark):
    h = history.listing_history_backfill(history_months(spark))
    versions = sorted((r.listing_id, r.valid_from, r.valid_to, r.number_of_reviews) for r in h.collect())
    ts = dt.datetime
    assert versions == [
        (1, ts(2020, 5, 1), ts(2020, 7, 1), 0),
        (1, ts(2020, 7, 1), ts(2020, 9, 1), 2),
        (1, ts(2020, 9, 1), ts(2020, 10, 1), 2),
        (1, ts(2020, 10, 1), None, 2),
        (2, ts(2020, 6, 1), None, 5),
    ]
    at = {r.listing_id: r.valid_from for r in scd2.versions_as_of(h, "2020-07-01 00:00:00").collect()}
    assert at == {1: ts(2020, 7, 1), 2: ts(2020, 6, 1)}
    changes = sorted((r.changed_at, r.old_price, r.new_price) for r in history.listing_price_changes(h).collect())
    assert changes == [(ts(2020, 9, 1), Decimal("100.00"), Decimal("120.00")), (ts(2020, 10, 1), Decimal("120.00"), Decimal("100.00"))]


def test_month_by_month_merge_equals_backfill(spark):
    months = history_months(spark)
    merged = None
    for (month,) in months.select("month_year").distinct().orderBy("month_year").collect():
        batch = months.where(F.col("month_year") == F.lit(month))
        merged = scd2.merge(merged, batch, ["listing_id"], history.LISTING_CHECKED, history.month_start(month))
        merged = spark.createDataFrame(merged.collect(), merged.schema)
    assert_same_rows(spark_rows(merged), spark_rows(history.listing_history_backfill(months)))


def test_merge_is_idempotent_for_unchanged_input(spark):
    census = jobs.staged_census(spark, f"{_root()}/sf0.001")
    first = history.census_snapshot(None, census, "2021-05-01 00:00:00")
    first = spark.createDataFrame(first.collect(), first.schema)
    again = history.census_snapshot(first, census, "2021-06-01 00:00:00")
    assert_same_rows(spark_rows(again), spark_rows(first))


def test_merge_closes_changed_keys_and_keeps_absent_ones(spark):
    schema = "k int, v string"
    t1 = scd2.merge(None, spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], schema), ["k"], ["v"], "2021-01-01 00:00:00")
    t1 = spark.createDataFrame(t1.collect(), t1.schema)
    batch = spark.createDataFrame([(1, "a"), (2, "c"), (3, None), (4, "d")], schema)
    t2 = scd2.merge(t1, spark.createDataFrame(batch.where("k != 3").collect(), schema), ["k"], ["v"], "2021-02-01 00:00:00")
    rows = sorted((r.k, r.v, r.valid_from.month, r.valid_to.month if r.valid_to else None) for r in t2.collect())
    assert rows == [(1, "a", 1, None), (2, "b", 1, 2), (2, "c", 2, None), (3, None, 1, None), (4, "d", 2, None)]


@pytest.mark.parametrize(
    "rows, as_of",
    [([(1, "a"), (1, "b")], "2021-02-01 00:00:00"), ([(None, "a")], "2021-02-01 00:00:00"), ([(5, "a")], "2021-01-01 00:00:00")],
)
def test_merge_rejects_bad_batches(spark, rows, as_of):
    schema = "k int, v string"
    h = scd2.merge(None, spark.createDataFrame([(1, "a")], schema), ["k"], ["v"], "2021-01-01 00:00:00")
    with pytest.raises(scd2.HistoryError):
        scd2.merge(h, spark.createDataFrame(rows, schema), ["k"], ["v"], as_of)


def test_suburbs_with_two_areas_are_rejected(spark):
    suburbs = spark.createDataFrame(
        [("a", "x"), ("a", "x"), ("b", "x"), ("b", "y"), ("c", None), ("c", "z"), (None, "x"), ("d", None)],
        "suburb_name string, lga_name string",
    )
    accepted, rejected = history.split_suburb_batch(suburbs)
    assert sorted((r.suburb_name, r.lga_name) for r in accepted.collect()) == [("a", "x"), ("d", None)]
    assert sorted(str(r.suburb_name) for r in rejected.collect()) == ["None", "b", "c"]


def test_each_listing_has_one_open_version_and_no_overlap(spark, data_root):
    h = jobs.listing_history(spark, f"{data_root}/odd")
    open_counts = h.groupBy("listing_id").agg(F.count_if(F.col("valid_to").isNull()).alias("n"))
    assert open_counts.where("n != 1").count() == 0
    assert h.where(F.col("valid_to").isNotNull() & (F.col("valid_to") <= F.col("valid_from"))).count() == 0


def test_revenue_agrees_across_marts(spark, data_root):
    assert jobs.revenue_reconciliation(spark, f"{data_root}/odd").where(~F.col("agree")).count() == 0


def test_listing_months_unique_and_from_staged_rows(spark, data_root):
    months = jobs.listing_months(spark, f"{data_root}/odd")
    assert months.groupBy("listing_id", "month_year").count().where("count > 1").count() == 0
    staged = jobs.staged_listings(spark, f"{data_root}/odd").select(*STAGED_LISTING_COLUMNS)
    assert months.exceptAll(staged).count() == 0


def _root():
    import os

    return os.environ["TEST_DATA_DIR"].rstrip("/")


def test_monthly_history_resumes_from_the_newest_version(spark, data_root):
    import tempfile

    from stayscope.sources.versions import VersionedTable

    months = jobs.listing_months(spark, f"{data_root}/sf0.001")
    month_list = [r[0] for r in months.select("month_year").distinct().orderBy("month_year").collect()]
    root = tempfile.mkdtemp(prefix="monthly-history-")
    # A first run stops after six months; a second writer resumes from the manifest.
    history.listing_history_monthly(months, VersionedTable(spark, root), month_list[:6])
    resumed = VersionedTable(spark, root)
    assert resumed.latest_version() == 6
    final = history.listing_history_monthly(months, resumed, month_list)
    assert resumed.latest_version() == len(month_list)
    assert_same_rows(spark_rows(final), spark_rows(history.listing_history_backfill(months)))
