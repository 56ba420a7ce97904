"""Prices beside those of the nearest similar listings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.nearest import nearest_lists

ALIKE = ("month_year", "room_type", "accommodates")
NEIGHBOURS = 10


def priced_places(months: DataFrame, positions: DataFrame) -> DataFrame:
    """Listing-months that can be compared: with a price, a position, a room
    type and a capacity."""
    known = months.where((F.col("price_per_night") > 0) & F.col("room_type").isNotNull() & F.col("accommodates").isNotNull())
    return known.join(positions, "listing_id").select(F.col("listing_id").alias("id"), "latitude", "longitude", *ALIKE, "price_per_night")


def comparable_listings(placed: DataFrame) -> DataFrame:
    """Each of ``priced_places`` beside the ten nearest listings of the same
    month, room type and capacity: who they are, how far they reach, and how
    the price compares with their median. Without any, the list is empty."""
    found = nearest_lists(placed, placed, NEIGHBOURS, within=ALIKE, listed=["price_per_night"])
    prices = F.transform(F.array_sort("near.point.price_per_night"), lambda p: p.cast("double"))
    count = F.size("near")
    middle = lambda i: F.element_at(prices, i.cast("int"))
    median = F.when(count > 0, (middle(F.floor((count + 1) / 2)) + middle(F.floor(count / 2) + 1)) / 2)
    return found.withColumn("median_price", median).select(
        F.col("id").alias("listing_id"),
        "month_year",
        "price_per_night",
        F.col("near.id").alias("comparable_ids"),
        F.try_element_at("near.metres", F.lit(-1)).alias("farthest_m"),
        "median_price",
        (F.col("price_per_night").cast("double") / F.col("median_price") - 1).alias("price_gap"),
    )
