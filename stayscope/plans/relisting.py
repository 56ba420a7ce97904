"""Properties that vanish and return under a new listing id.

A relisted property stands at the same place and shares most traits with the
listing that ended before it, but nothing needs to be equal. How much each
trait tells is learned from the listings themselves: pairs of neighbours seen
in the same month are certainly two properties and show how often different
ones agree by chance; expectation maximization then finds how often pairs of
one property agree, and how many there are. Ids play no part.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.operators.nearest import metres_between
from stayscope.plans.location import degrees
from stayscope.plans.pricing import amenity_names
from stayscope.plans.staging import staged_listing_columns
from stayscope.sources.tables import publish

# Neighbours lie in the same or adjoining squares of this many degrees, about a block of houses.
SQUARE = 0.001
ROUNDS = 100
# Pairs that the starting guess counts for, and its share of full agreement.
GUESS_PAIRS, GUESS_AGREES = 4.0, 0.9


def listing_profiles(raw: DataFrame) -> DataFrame:
    """One row per listing that has a position: first and last month, its
    middle position and price, and its most frequent traits. A faulty row
    among several changes none of them."""
    placed = (F.when(F.col("at").isNotNull(), F.col("at")[i]).cast("double").alias(c) for i, c in enumerate(("latitude", "longitude")))
    latitude, longitude = degrees("LATITUDE", 90), degrees("LONGITUDE", 180)
    at = F.when(latitude.isNotNull() & longitude.isNotNull(), F.array(latitude, longitude)).alias("at")
    staged = raw.select(*staged_listing_columns(raw), amenity_names("AMENITIES").alias("amenities"), at).select("*", *placed)
    traits = ("suburb_name", "property_type", "room_type", "accommodates", "amenities")
    middle = {"price": "price_per_night", "latitude": "latitude", "longitude": "longitude"}
    profiles = staged.groupBy("listing_id").agg(
        F.min("month_year").alias("first_month"),
        F.max("month_year").alias("last_month"),
        *[F.percentile(c, F.lit(0.5)).alias(name) for name, c in middle.items()],
        *[F.mode(c, True).alias(c) for c in traits],
    )
    return profiles.where(F.col("first_month").isNotNull() & F.col("latitude").isNotNull())


def _level(value: Column, *bounds: float) -> Column:
    """How many bounds ``value`` exceeds; -1 if it isn't known."""
    return F.when(value.isNull(), -1).otherwise(sum((value > b).cast("int") for b in bounds))


def _neighbours(profiles: DataFrame) -> DataFrame:
    """Pairs of listings ``a`` and ``b`` in adjoining squares that share the
    room type or the property type, with the levels of their differences."""
    row, column = (F.floor(F.col(c) / SQUARE).cast("int") for c in ("latitude", "longitude"))
    kinds = F.array_compact(F.array(F.concat(F.lit("room "), "room_type"), F.concat(F.lit("type "), "property_type")))
    # Every listing goes to many squares; only how many amenities are shared matters there, not their names.
    profiles = profiles.withColumn("amenities", F.transform("amenities", lambda a: F.xxhash64(a)))
    placed = profiles.select(F.struct(*profiles.columns).alias("who"), row.alias("row"), column.alias("column"), F.explode(kinds).alias("kind"))
    around = lambda c: F.explode(F.sequence(F.col(c) - 1, F.col(c) + 1)).alias(c)
    left = placed.select(F.col("who").alias("a"), around("row"), "column", "kind").select("a", "row", around("column"), "kind")
    pairs = left.join(placed.withColumnRenamed("who", "b"), ["row", "column", "kind"]).where("a.listing_id <> b.listing_id")
    # Pairs that share both kinds are kept once.
    both = (F.col("a.room_type") == F.col("b.room_type")) & (F.col("a.property_type") == F.col("b.property_type"))
    pairs = pairs.where(~F.coalesce(both, F.lit(False)) | F.col("kind").startswith("room "))

    metres = metres_between(F.col("a.latitude"), F.col("a.longitude"), F.col("b.latitude"), F.col("b.longitude"))
    shared = F.size(F.array_intersect("a.amenities", "b.amenities"))
    apart = 1 - 2 * shared / F.nullif(F.size("a.amenities") + F.size("b.amenities"), F.lit(0))
    price = F.abs(F.ln(F.nullif(F.col("a.price"), F.lit(0.0)) / F.nullif(F.col("b.price"), F.lit(0.0))))
    differs = lambda c: (F.col(f"a.{c}") != F.col(f"b.{c}")).cast("int")
    levels = F.array(
        _level(metres, 75, 150),
        _level(apart, 0.1, 0.25, 0.5),
        _level(price, 0.1, 0.3),
        _level(F.abs(F.col("a.accommodates") - F.col("b.accommodates")), 0, 1),
        _level(differs("property_type"), 0),
        _level(differs("room_type"), 0),
        _level(differs("suburb_name"), 0),
    )
    return pairs.select("a", "b", levels.alias("levels"), metres.alias("metres"), apart.alias("apart"), price.alias("price_gap"))


def match_probabilities(different: dict[tuple, int], unknown: dict[tuple, int]) -> dict[tuple, float]:
    """Probability that a pair with these levels is one property, for each
    pattern of ``unknown``; both give the number of pairs by pattern, and those
    of ``different`` are known to be two."""
    if not unknown:
        return {}
    patterns = np.array(list(unknown))
    counts = np.array(list(unknown.values()), dtype=float)
    known = np.array(list(different) or np.empty((0, patterns.shape[1])), dtype=int)
    weights = np.array(list(different.values()), dtype=float)
    sizes = np.maximum(patterns.max(axis=0), known.max(axis=0, initial=0)) + 1
    share = lambda values, by, size, guess: (np.bincount(values[values >= 0], by[values >= 0], size) + guess) / (by[values >= 0].sum() + guess.sum())
    chance = [share(known[:, i], weights, n, np.full(n, 1 / n)) for i, n in enumerate(sizes)]
    guesses = []
    for n in sizes:
        guess = np.full(n, (1 - GUESS_AGREES) / max(n - 1, 1))
        guess[0] = GUESS_AGREES
        guesses.append(guess)
    of = lambda tables: np.prod([np.where(patterns[:, i] >= 0, t[patterns[:, i]], 1) for i, t in enumerate(tables)], axis=0)
    matched, part = guesses, 0.01
    for _ in range(ROUNDS):
        one, two = part * of(matched), (1 - part) * of(chance)
        belief = one / (one + two)
        part = float(np.clip((counts * belief).sum() / counts.sum(), 1e-9, 0.99))
        matched = [share(patterns[:, i], counts * belief, len(g), g * GUESS_PAIRS) for i, g in enumerate(guesses)]
    return dict(zip(unknown, belief.tolist()))


def _one_to_one(pairs: DataFrame, root: str) -> DataFrame:
    """Pairs that are each other's best, again and again among those left."""
    rank = [F.desc("match_probability"), "apart", "metres", "price_gap", "gap", "old_id", "new_id"]
    chosen, step = None, 0
    while True:
        best = lambda c: F.row_number().over(Window.partitionBy(c).orderBy(*rank))
        mutual = pairs.withColumn("_a", best("old_id")).withColumn("_b", best("new_id")).where("_a = 1 AND _b = 1").drop("_a", "_b")
        mutual = publish(mutual, root, "work", f"mutual_{step}")
        if mutual.isEmpty():
            return chosen if chosen is not None else mutual
        chosen = mutual if chosen is None else chosen.unionByName(mutual)
        pairs = pairs.join(mutual.select("old_id"), "old_id", "left_anti").join(mutual.select("new_id"), "new_id", "left_anti")
        pairs, step = publish(pairs, root, "work", f"left_{step}"), step + 1


def _possible_pairs(profiles: DataFrame) -> DataFrame:
    """Neighbours of which the second appears after the first has ended, and
    ``together``, those seen at the same time. The latter are most by far and
    are only counted, so nothing but their levels is kept."""
    pairs = _neighbours(profiles).select(
        F.col("a.listing_id").alias("old_id"),
        F.col("b.listing_id").alias("new_id"),
        F.months_between("b.first_month", "a.last_month").alias("gap"),
        ((F.col("a.first_month") <= F.col("b.last_month")) & (F.col("b.first_month") <= F.col("a.last_month"))).alias("together"),
        "levels", "metres", "apart", "price_gap",
    )
    own = [F.when(~F.col("together"), F.col(c)).alias(c) for c in ("old_id", "new_id", "gap", "metres", "apart", "price_gap")]
    return pairs.where("together OR gap > 0").select("together", "levels", *own)


def relisted_properties(profiles: DataFrame, root: str) -> DataFrame:
    """``old_id``, ``new_id`` and ``match_probability`` of listings judged to be
    one property, where the new listing's first month is later than the old
    one's last. No id is old twice or new twice. Steps are stored below ``root``."""
    pairs = publish(_possible_pairs(profiles), root, "work", "neighbours")
    # A few thousand patterns at most, however many pairs there are.
    counted = pairs.groupBy("together", "levels").count().collect()
    by_pattern = [{tuple(r["levels"]): r["count"] for r in counted if r["together"] == t} for t in (True, False)]
    beliefs = [(list(levels), p) for levels, p in match_probabilities(*by_pattern).items() if p >= 0.5]
    judged = profiles.sparkSession.createDataFrame(beliefs, "levels array<int>, match_probability double")
    likely = pairs.where(~F.col("together")).join(F.broadcast(judged), "levels").drop("levels", "together")
    return _one_to_one(publish(likely, root, "work", "likely"), root).select("old_id", "new_id", "match_probability")
