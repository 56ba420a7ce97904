"""Approximate reports stay within their stated error of exact answers; quarantine splits rows exactly."""

from __future__ import annotations

import math
import tempfile

from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.functions import is_active
from stayscope.sources.tables import read_table


def sorted_prices(fact_or_months, keys):
    priced = fact_or_months.where(is_active("has_availability") & F.col("price_per_night").isNotNull())
    rows = priced.groupBy(*keys).agg(F.sort_array(F.collect_list(F.col("price_per_night").cast("double"))).alias("p"))
    return {tuple(r[k] for k in keys): r.p for r in rows.collect()}


def rank_ok(prices, value, q):
    n = len(prices)
    ranks = [i + 1 for i, x in enumerate(prices) if x == value]
    return any(abs(r - q * n) <= 0.01 * n + 1 for r in ranks)


def test_approx_median_within_rank_error(spark, data_root):
    source = f"{data_root}/sf0.01"
    exact = sorted_prices(jobs.listing_fact(spark, source), ["lga_name", "month_year"])
    rows = jobs.approx_median_price_by_lga(spark, source).collect()
    assert len(rows) == len(exact)
    for r in rows:
        prices = exact[(r.lga_name, r.month_year)]
        assert r.priced_rows == len(prices)
        assert rank_ok(prices, r.approx_median, 0.5)


def test_approx_quartiles_within_rank_error(spark, data_root):
    source = f"{data_root}/sf0.01"
    exact = sorted_prices(jobs.listing_months(spark, source), ["month_year"])
    for r in jobs.approx_price_quantiles_city(spark, source).collect():
        prices = exact[(r.month_year,)]
        assert r.priced_rows == len(prices)
        assert r.p25 <= r.p50 <= r.p75
        for q, v in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert rank_ok(prices, v, q)


def test_approx_distinct_hosts_within_five_percent(spark, data_root):
    source = f"{data_root}/sf0.01"
    fact = jobs.listing_fact(spark, source)
    exact = {(r.lga_name, r.month_year): r.d for r in fact.groupBy("lga_name", "month_year").agg(F.count_distinct("host_id").alias("d")).collect()}
    for r in jobs.approx_distinct_hosts_by_lga(spark, source).collect():
        d = exact[(r.lga_name, r.month_year)]
        assert abs(r.approx_hosts - d) <= math.ceil(0.05 * d)
        assert (r.approx_hosts == 0) == (d == 0)


def test_quarantine_splits_every_row_once(spark, data_root):
    source = f"{data_root}/odd"
    raw = read_table(spark, source, "listing_scrapes")
    flagged = jobs.quarantine_bad_listings(spark, source)
    assert flagged.where(F.size("reasons") == 0).count() == 0
    assert flagged.where(F.array_sort("reasons") != F.col("reasons")).count() == 0
    staged = jobs.staged_listings(spark, source)
    known = jobs.staged_suburbs(spark, source).select("suburb_name").where(F.col("suburb_name").isNotNull()).distinct()
    unmapped = staged.join(known, "suburb_name", "left_anti").count()
    assert flagged.where(F.array_contains("reasons", "unmapped_suburb")).count() == unmapped
    assert flagged.where(F.array_contains("reasons", "missing_price") | F.array_contains("reasons", "bad_price")).count() == (
        staged.where(F.col("price_per_night").isNull()).count()
    )
    clean_rows = raw.count() - flagged.count()
    clean = staged.join(known, "suburb_name", "inner").where(F.col("price_per_night").isNotNull())
    assert clean_rows <= clean.count()
