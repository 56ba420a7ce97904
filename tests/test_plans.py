"""Physical plan shape: pruned scans, broadcast lookups, no Python and no cartesian products."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

import pytest

from stayscope import jobs


def plan_text(df) -> str:
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain("formatted")
    return buffer.getvalue()


def test_fact_prunes_columns_and_broadcasts_lookups(spark, data_root):
    plan = plan_text(jobs.listing_fact(spark, f"{data_root}/sf0.001"))
    listing_scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "LISTING_ID" in line]
    assert listing_scan and all("DESCRIPTION" not in line and "AMENITIES" not in line for line in listing_scan)
    assert plan.count("BroadcastHashJoin") >= 2
    assert "SortMergeJoin" not in plan


@pytest.mark.parametrize(
    "name",
    ["neighbourhood_monthly_mart", "host_performance", "price_change_rate_by_area", "listing_churn_by_lga",
     "point_in_time_listing_join", "duplicate_scrape_report", "quarantine_bad_listings"],
)
def test_no_python_udf_or_cartesian_product(spark, data_root, name):
    df = getattr(jobs, name)(spark, f"{data_root}/sf0.001")
    plan = plan_text(df)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, name


def test_listing_months_limit_each_key_before_the_shuffle(spark, data_root):
    plan = plan_text(jobs.listing_months(spark, f"{data_root}/sf0.001"))
    tree = plan.split("\n\n")[0]
    exchange = tree.index("Exchange")
    assert "WindowGroupLimit" in tree[exchange:], "the limit must also run below the shuffle, in the map tasks"
    assert "WindowGroupLimit" in tree[:exchange]


def test_fact_shuffles_listing_rows_once(spark, data_root):
    plan = plan_text(jobs.listing_fact(spark, f"{data_root}/sf0.001")).split("\n\n")[0]
    assert len(re.findall(r"(?<!Broadcast)Exchange \(", plan)) == 1
    assert plan.count("BroadcastExchange") >= 2


def test_churn_deduplicates_the_listings_once(spark, data_root):
    plan = plan_text(jobs.listing_churn_by_lga(spark, f"{data_root}/sf0.001")).split("\n\n")[0]
    assert plan.count("Window (") == 1


def test_late_arrivals_read_the_rows_once(spark, data_root):
    plan = plan_text(jobs.late_arrival_report(spark, f"{data_root}/sf0.001")).split("\n\n")[0]
    assert plan.count("Scan parquet") == 1 and "Join" not in plan


def test_repeated_rows_are_found_without_shuffling_their_texts(spark, data_root):
    plan = plan_text(jobs.duplicate_scrape_report(spark, f"{data_root}/sf0.001"))
    exchanges = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchanges and not any("DESCRIPTION" in columns for columns in exchanges)
