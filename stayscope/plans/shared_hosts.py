"""Hosts that two areas have in common, from small stored summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A summary keeps up to 2^14 hashed hosts: exact below, a standard error of 0.8 % beyond.
SUMMARY_SIZE = 14


def host_summaries(fact: DataFrame) -> DataFrame:
    """One mergeable set summary of the hosts of each area and month, at most
    130 kB however many hosts there are."""
    return (
        fact.where(F.col("host_id").isNotNull())
        .groupBy("lga_name", "month_year")
        .agg(F.theta_sketch_agg("host_id", SUMMARY_SIZE).alias("hosts"))
    )


def shared_hosts(summaries: DataFrame, first_month: str, last_month: str) -> DataFrame:
    """Estimated hosts of every two areas, and of both, over the months from
    ``first_month`` to ``last_month``.

    A host counts once however many months or listings it has. The result has
    a row for each pair of areas, so areas are paired with each other; there
    are as many as the area list has, not more with more listings.
    """
    months = F.col("month_year").between(F.lit(first_month).cast("date"), F.lit(last_month).cast("date"))
    areas = summaries.where(months).groupBy("lga_name").agg(F.theta_union_agg("hosts", SUMMARY_SIZE).alias("hosts"))
    side = lambda x: areas.select(F.col("lga_name").alias(f"lga_{x}"), F.col("hosts").alias(f"of_{x}"))
    return side("a").join(F.broadcast(side("b")), F.col("lga_a") < F.col("lga_b")).select(
        "lga_a",
        "lga_b",
        F.theta_sketch_estimate("of_a").alias("hosts_a"),
        F.theta_sketch_estimate("of_b").alias("hosts_b"),
        F.theta_sketch_estimate(F.theta_intersection("of_a", "of_b")).alias("shared_hosts"),
    )
