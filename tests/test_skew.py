"""A hot key holding a third of the rows gives the same results as a brute-force count."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stayscope.plans import marts, models
from tests.test_marts_and_history import LISTING_SCHEMA


def test_hot_copies_and_hot_area(spark):
    may = dt.date(2020, 5, 1)
    # Made-up rows for the test: 3,000 exact copies of one listing-month, one
    # rescrape of it with a later date, and 6,000 other listings in the same suburb.
    hot = (7, may, dt.date(2020, 5, 3), 1, "Host", "f", "north cove", "Apartment", "Private room", 2,
           Decimal("100.00"), "t", 10, 5, Decimal("90.00"))
    rescrape = hot[:2] + (dt.date(2020, 5, 20),) + hot[3:10] + (Decimal("120.00"),) + hot[11:]
    others = [
        (1000 + i, may, may, i % 50, "Host", "f", "north cove", "Apartment", "Private room", 2,
         Decimal(100 + i % 7), "t" if i % 4 else None, i % 31, 0, None)
        for i in range(6000)
    ]
    staged = spark.createDataFrame([hot] * 3000 + [rescrape] + others, LISTING_SCHEMA).repartition(16)
    months = models.listing_months(staged)
    assert months.count() == 6001
    kept = months.where(F.col("listing_id") == 7).collect()
    assert len(kept) == 1 and kept[0].price_per_night == Decimal("120.00")
    fact = models.with_revenue(months).withColumn("lga_name", F.lit("north"))
    mart = marts.neighbourhood_mart(fact).collect()[0]
    active_others = [r for r in others if r[11] == "t"]
    assert mart.total_listings == 6001
    assert mart.active_listings == 1 + len(active_others)
    expected_revenue = Decimal("120.00") * 20 + sum(r[10] * (30 - r[12]) for r in active_others)
    assert mart.total_estimated_revenue == expected_revenue
