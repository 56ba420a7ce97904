"""Hand-worked cases of the location, price and delivery reports; all rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayscope.plans import location, pricing
from stayscope.streaming.health import sudden_gaps


def test_unmapped_listings_go_to_the_closest_centre(spark):
    raw = spark.createDataFrame(
        [(1, "0", "0"), (1, "0", "2"), (2, "0", "10"), (3, "0", "3"), (4, "1e1", "3"), (5, "91", "0"), (6, "0", "5.5")],
        "LISTING_ID long, LATITUDE string, LONGITUDE string",
    )
    latest = spark.createDataFrame(
        [(1, "west"), (2, "east"), (3, None), (4, "lost"), (5, "lost"), (6, "lost")], "listing_id long, suburb_name string"
    )
    suburbs = spark.createDataFrame(
        [("b", "west"), ("a", "west"), (None, "west"), ("c", "east"), ("d", "unused"), ("e", None)],
        "lga_name string, suburb_name string",
    )
    found = {r["listing_id"]: r for r in location.locate_unmapped_listings(raw, latest, suburbs).collect()}
    assert set(found) == {3, 4, 5, 6}
    # "west" lies at 1 degree east, "east" at 10; 5.5 is as far from both.
    assert (found[3]["nearest_suburb"], found[3]["lga_names"]) == ("west", ["a", "b"])
    assert found[3]["distance_km"] == pytest.approx(2 * math.pi * 6371 / 180)
    assert found[6]["distance_km"] == pytest.approx(4.5 * math.pi * 6371 / 180)
    assert all(tuple(found[i])[2:] == (None, None, None) for i in (4, 5))


def test_price_factors_minimise_the_stated_sum(spark):
    rng = np.random.default_rng(3)
    names = ["amenity:Wifi", "amenity:a:b", "amenity:Pool", "room_type:Flat", "room_type:Room"]
    has = rng.random((60, 5)) < 0.5
    log_price = has @ np.array([0.3, -0.2, 0.8, 0.1, 0.0]) + 4 + rng.normal(0, 0.1, 60)
    rows = [(float(p), [n for n, h in zip(names, row) if h]) for p, row in zip(log_price, has)]
    got = pricing.price_drivers(spark.createDataFrame(rows, "log_price double, traits array<string>")).collect()
    x, y = has - has.mean(0), log_price - log_price.mean()
    weights = np.linalg.solve(x.T @ x + np.eye(5), x.T @ y)
    factors = {f"{r['kind']}:{r['trait']}": r["price_factor"] for r in got}
    assert factors == pytest.approx(dict(zip(names, np.exp(weights))), rel=1e-8)
    assert sum(r["fact_rows"] for r in got) == has.sum()


def test_amenities_are_texts_of_a_json_array(spark):
    texts = ['["Wifi", "Pool", "Wifi"]', '["wifi"]', "Wifi", '{"a": "Wifi"}', "[1, 2]", "[]", None, '["cut']
    raw = spark.createDataFrame([(1, t) for t in texts], "id long, AMENITIES string")
    [row] = pricing.listing_month_amenities(raw, F.col("id"), F.lit(None).cast("date")).collect()
    assert sorted(row["amenities"]) == ["Pool", "Wifi", "wifi"]


def test_alerts_need_more_than_five_points(spark):
    counts = spark.createDataFrame(
        [
            ("a", dt.datetime(2020, 1, 1), "price", 100, 50),
            ("b", dt.datetime(2020, 1, 2), "price", 20, 11),
            ("c", dt.datetime(2020, 1, 2), "price", 20, 12),
            ("d", dt.datetime(2020, 1, 3), "price", 10, 5),
        ],
        "source_file string, delivered_at timestamp, column_name string, rows long, nulls long",
    )
    # b is exactly 0.05 above; c is compared with the first arrival only.
    [alert] = sudden_gaps(counts).collect()
    assert (alert["source_file"], alert["null_share"], alert["earlier_null_share"]) == ("c", 0.6, 0.5)
