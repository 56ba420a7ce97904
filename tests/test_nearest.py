"""Nearest points and comparable listings against all pairs compared."""

from __future__ import annotations

import math
import random
import statistics
from collections import defaultdict

import pytest

from stayscope import jobs
from stayscope.operators.nearest import nearest, nearest_lists
from stayscope.plans.location import listing_positions
from stayscope.sources.tables import read_table


def metres(a, b):
    (lat_a, lon_a), (lat_b, lon_b) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return math.floor(2 * 6_371_000 * math.asin(min(1, math.sqrt(h))) + 0.5)


def all_pairs(points, k):
    """Nearest (metres, id) of each (id, lat, lon, group)."""
    groups = defaultdict(list)
    for i, lat, lon, group in points:
        groups[group].append((i, (lat, lon)))
    out = {}
    for group, members in groups.items():
        for i, at in members:
            near = sorted((metres(at, other), j) for j, other in members if j != i)[:k]
            if near and group is not None:
                out[i, group] = near
    return out


def world(seed):
    """Made-up places: a dense city, a tower, both poles and both sides of the
    date line, and few points anywhere."""
    pick = random.Random(seed)
    near = lambda lat, lon, spread: (min(90.0, max(-90.0, lat + pick.gauss(0, spread))), (lon + pick.gauss(0, spread) + 180) % 360 - 180)
    places = [near(-33.9, 151.2, 0.02) for _ in range(150)] + [(-33.9, 151.2)] * 15 + [near(10, 180, 0.3) for _ in range(40)]
    places += [near(90, 0, 0.2) for _ in range(20)] + [(pick.uniform(-90, 90), pick.uniform(-180, 180)) for _ in range(30)]
    ids = pick.sample(range(1000), len(places))
    return [(i, lat, lon, pick.choice(["a", "a", "b"])) for i, (lat, lon) in zip(ids, places)] + [(2000, 0.0, 0.0, "alone"), (2001, 0.0, 0.0, None)]


@pytest.mark.parametrize("k", [1, 10])
def test_nearest_equal_all_pairs(spark, k):
    points = world(k)
    df = spark.createDataFrame(points, "id long, latitude double, longitude double, kind string")
    found = defaultdict(list)
    for r in nearest(df, df, k, within=["kind"]).orderBy("place").collect():
        found[r.id, r.kind].append((r.metres, r.point.id))
    assert found == all_pairs(points, k)


@pytest.fixture
def small_tiles(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "40")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_lists_are_whole_where_neighbours_lie_in_other_tiles(spark, small_tiles):
    points = world(3) + [(3000 + i, -33.9, 151.2, "a") for i in range(200)]
    df = spark.createDataFrame(points, "id long, latitude double, longitude double, kind string")
    rows = nearest_lists(df, df, 10, within=["kind"]).collect()
    assert len(rows) == len(points)
    found = {(r.id, r.kind): [(n.metres, n.id) for n in r.near] for r in rows}
    expected = all_pairs(points, 10)
    assert found == {(i, kind): expected.get((i, kind), []) for i, _, _, kind in points}


def test_other_points_than_queries_and_no_groups(spark, small_tiles):
    points, queries = world(4), [(5000 + i, lat, lon) for i, lat, lon, _ in world(5)]
    both = [(i, (lat, lon)) for i, lat, lon, _ in points]
    df = spark.createDataFrame(points, "id long, latitude double, longitude double, kind string")
    asked = spark.createDataFrame(queries, "id long, latitude double, longitude double")
    found = defaultdict(list)
    for r in nearest(asked, df, 3).orderBy("place").collect():
        found[r.id].append((r.metres, r.point.id))
    assert found == {i: sorted((metres((lat, lon), at), j) for j, at in both)[:3] for i, lat, lon in queries}


def test_comparable_listings_equal_all_pairs(spark, data_root):
    source = f"{data_root}/sf0.001"
    at = {r[0]: (r.latitude, r.longitude) for r in listing_positions(read_table(spark, source, "listing_scrapes")).collect()}
    rows = [
        r for r in jobs.listing_months(spark, source).collect()
        if r.price_per_night and r.price_per_night > 0 and r.room_type and r.accommodates is not None and r.listing_id in at
    ]
    prices = {(r.listing_id, r.month_year): r.price_per_night for r in rows}
    near = all_pairs([(r.listing_id, *at[r.listing_id], (r.month_year, r.room_type, r.accommodates)) for r in rows], 10)
    near = {(i, group[0]): found for (i, group), found in near.items()}
    results = jobs.comparable_listings(spark, source).collect()
    assert {(r.listing_id, r.month_year): r.price_per_night for r in results} == prices and len(results) == len(rows) > 300
    for r in results:
        expected = near.get((r.listing_id, r.month_year), [])
        assert r.comparable_ids == [i for _, i in expected]
        assert r.farthest_m == (expected[-1][0] if expected else None)
        median = statistics.median(float(prices[i, r.month_year]) for _, i in expected) if expected else None
        assert r.median_price == median
        assert r.price_gap == (None if median is None else pytest.approx(float(r.price_per_night) / median - 1))
