"""Estimated common hosts against exact sets."""

from __future__ import annotations

import datetime as dt
from itertools import combinations

from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.plans.shared_hosts import host_summaries, shared_hosts


def test_small_areas_are_exact(spark, data_root):
    source = f"{data_root}/sf0.01"
    hosts = {}
    for r in jobs.listing_fact(spark, source).select("lga_name", "host_id", "month_year").distinct().collect():
        if r.host_id is not None and dt.date(2020, 7, 1) <= r.month_year <= dt.date(2020, 12, 1):
            hosts.setdefault(r.lga_name, set()).add(r.host_id)
    expected = [(a, b, len(hosts[a]), len(hosts[b]), len(hosts[a] & hosts[b])) for a, b in combinations(sorted(hosts), 2)]
    assert sorted(map(tuple, jobs.shared_hosts_by_area(spark, source).collect())) == expected and len(expected) > 100


def test_large_areas_are_within_five_percent(spark):
    # Made-up hosts: areas of 150,000 and 60,000, of which 30,000 in both.
    both = [("a", 0, 150_000), ("b", 120_000, 180_000)]
    fact = None
    for lga, first, last in both:
        rows = spark.range(first, last).select(F.lit(lga).alias("lga_name"), F.col("id").alias("host_id"), F.explode(F.array(F.lit(5), F.lit(6))).alias("m"))
        fact = rows if fact is None else fact.unionByName(rows)
    fact = fact.withColumn("month_year", F.make_date(F.lit(2020), "m", F.lit(1)))
    summaries = host_summaries(fact)
    (row,) = shared_hosts(summaries, "2020-05-01", "2020-06-01").collect()
    assert abs(row.hosts_a - 150_000) < 7_500 and abs(row.hosts_b - 60_000) < 3_000 and abs(row.shared_hosts - 30_000) < 9_000
    assert shared_hosts(summaries, "2021-05-01", "2021-06-01").count() == 0
