"""Placing listings where the suburb map has no entry for their suburb."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.operators.spelling import similar_pairs

EARTH_RADIUS_KM = 6371.0
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def degrees(c: str, limit: int) -> F.Column:
    """A plain decimal number up to ``limit`` either side of 0; NULL for other text."""
    value = F.when(F.col(c).rlike(PLAIN_DECIMAL), F.col(c).try_cast("decimal(18,12)"))
    return F.when(F.abs(value) <= limit, value)


def _mean(c: str) -> F.Column:
    # Exact sums, so that the order of rows never decides which centre is closest.
    return (F.sum(c).cast("double") / F.count("*")).alias(c)


def listing_positions(raw: DataFrame) -> DataFrame:
    """Mean position of each listing over its rows with two valid coordinates."""
    placed = raw.select(
        F.col("LISTING_ID").cast("bigint").alias("listing_id"),
        degrees("LATITUDE", 90).alias("latitude"),
        degrees("LONGITUDE", 180).alias("longitude"),
    )
    return placed.dropna().groupBy("listing_id").agg(_mean("latitude"), _mean("longitude"))


def _haversine(lat_a, lon_a, lat_b, lon_b) -> F.Column:
    """Grows with the distance of two points; the arc follows from its root."""
    across = F.sin(F.radians(lat_b - lat_a) / 2)
    along = F.sin(F.radians(lon_b - lon_a) / 2)
    return across * across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along


def locate_unmapped_listings(raw: DataFrame, latest: DataFrame, suburbs: DataFrame) -> DataFrame:
    """The closest mapped suburb of each listing whose suburb is not in the map.

    A suburb lies at the mean position of its listings. The centres form one
    array that every task reads: its size is that of the suburb map, however
    many listings there are.
    """
    mapped = suburbs.where("suburb_name is not null").groupBy("suburb_name").agg(
        F.sort_array(F.collect_set("lga_name")).alias("lga_names")
    )
    located = latest.select("listing_id", "suburb_name").join(listing_positions(raw), "listing_id", "left")
    centres = (
        located.where("latitude is not null")
        .select("suburb_name", *(F.col(c).cast("decimal(20,14)").alias(c) for c in ("latitude", "longitude")))
        .groupBy("suburb_name")
        .agg(_mean("latitude"), _mean("longitude"))
        .join(mapped, "suburb_name")
        .agg(F.collect_list(F.struct("suburb_name", "latitude", "longitude", "lga_names")))
    )
    distances = F.transform(
        "centres",
        lambda c: F.struct(
            _haversine(F.col("latitude"), F.col("longitude"), c["latitude"], c["longitude"]).alias("far"),
            c["suburb_name"].alias("suburb_name"),
            c["lga_names"].alias("lga_names"),
        ),
    )
    nearest = F.when(F.col("latitude").isNotNull(), F.array_min(distances))
    return (
        located.join(mapped.select("suburb_name"), "suburb_name", "left_anti")
        .withColumn("centres", centres.scalar())
        .withColumn("nearest", nearest)
        .select(
            "listing_id",
            "suburb_name",
            F.col("nearest.suburb_name").alias("nearest_suburb"),
            F.col("nearest.lga_names").alias("lga_names"),
            (2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt("nearest.far")))).alias("distance_km"),
        )
        # least() skips NULL, so a listing without a position needs its own case.
        .withColumn("distance_km", F.when(F.col("nearest_suburb").isNotNull(), F.col("distance_km")))
    )


def match_misspelt_suburbs(unmapped: DataFrame, suburbs: DataFrame) -> DataFrame:
    """The mapped suburbs that each unmapped name most likely means.

    ``unmapped`` has ``suburb_name`` and ``listing_months``. A name within two
    edits of a mapped suburb gets all that are equally close; several mean that
    spelling alone doesn't decide.
    """
    known = suburbs.where(F.col("suburb_name").isNotNull()).select(F.col("suburb_name").alias("candidate")).distinct()
    pairs = similar_pairs(unmapped.where(F.col("suburb_name").isNotNull()).select("suburb_name"), known, edits=2)
    closest = pairs.groupBy("suburb_name", "edits").agg(F.array_sort(F.collect_set("candidate")).alias("candidates"))
    best = closest.groupBy("suburb_name").agg(F.min(F.struct("edits", "candidates")).alias("best"))
    return unmapped.join(best, "suburb_name").select("suburb_name", "best.edits", "best.candidates", "listing_months")
