"""Record linkage of listings: learned weights, one-to-one pairs, no false alarms."""

from __future__ import annotations

import random
from collections import Counter

from stayscope.plans.relisting import _one_to_one, _possible_pairs, listing_profiles, match_probabilities, relisted_properties
from stayscope.sources.tables import read_table


def test_weights_are_learned_from_pairs_known_to_differ():
    pick = random.Random(4)
    # Three traits; different properties agree on them in 50, 10 and 90 of 100 pairs.
    different = lambda: tuple(int(pick.random() > p) for p in (0.5, 0.1, 0.9))
    same = lambda: tuple(-1 if pick.random() < 0.1 else int(pick.random() > 0.95) for _ in range(3))
    known = Counter(different() for _ in range(5000))
    unknown = Counter(different() for _ in range(3000)) + Counter(same() for _ in range(300))
    found = match_probabilities(known, unknown)
    assert set(found) == set(unknown)
    assert found[0, 0, 0] > 0.5 > found[0, 1, 0] and found[1, 1, 1] < 0.01
    assert found[0, 0, 0] > found[-1, 0, 0] > found[1, 1, 0]
    assert match_probabilities(known, {}) == {} and match_probabilities({}, {(0, 0): 3}).keys() == {(0, 0)}


def test_pairs_are_one_to_one(spark, tmp_path):
    columns = "old_id long, new_id long, match_probability double, apart double, metres double, price_gap double, gap double"
    pairs = [(1, 11, 0.9), (1, 12, 0.95), (2, 12, 0.99), (2, 11, 0.6), (3, 11, 0.7), (3, 13, 0.55), (4, 13, 0.5)]
    df = spark.createDataFrame([(*p, 0.0, 0.0, 0.0, 1.0) for p in pairs], columns)
    assert sorted(r[:2] for r in _one_to_one(df, str(tmp_path)).collect()) == [(1, 11), (2, 12), (3, 13)]
    assert _one_to_one(df.limit(0), f"{tmp_path}/none").count() == 0


def test_listings_that_keep_their_id_are_left_alone(spark, data_root, tmp_path):
    raw = read_table(spark, f"{data_root}/sf0.01", "listing_scrapes")
    assert relisted_properties(listing_profiles(raw), str(tmp_path)).count() <= 1
    assert relisted_properties(listing_profiles(raw.limit(0)), f"{tmp_path}/none").count() == 0


def test_pairs_seen_together_are_only_counted(spark):
    columns = "listing_id long, first_month date, last_month date, price double, latitude double, longitude double, suburb_name string, property_type string, room_type string, accommodates int, amenities array<string>"
    months = [(1, 1, 3), (2, 2, 3), (3, 5, 6)]
    rows = [(i, f"2020-0{a}-01", f"2020-0{b}-01", 90.0, -33.9, 151.2, "manly", "House", "Entire home", 2, ["Wifi", "Pool", "Pool"]) for i, a, b in months]
    df = spark.createDataFrame(rows, columns.replace(" date", " string")).selectExpr("* except (first_month, last_month)", "date(first_month) first_month", "date(last_month) last_month")
    pairs = [(r.together, r.old_id, r.new_id, r.gap) for r in _possible_pairs(df).collect()]
    assert sorted(pairs, key=str) == [(False, 1, 3, 2.0), (False, 2, 3, 2.0), (True, None, None, None), (True, None, None, None)]
