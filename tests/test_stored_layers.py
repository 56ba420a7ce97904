"""Late deliveries, republishing, repeated snapshots and review sentiment."""

from __future__ import annotations

import datetime as dt

from stayscope import jobs
from stayscope.plans.analytics import review_sentiment
from stayscope.session import new_warehouse
from stayscope.sources.tables import publish


def test_republishing_replaces_the_whole_table(spark, tmp_path):
    two = spark.createDataFrame([(1, "a"), (2, "b")], "n int, part string")
    publish(two, str(tmp_path), "gold", "t", ["part"])
    assert publish(two.where("n = 1"), str(tmp_path), "gold", "t", ["part"]).collect() == [(1, "a")]
    assert publish(two.where("n = 3"), str(tmp_path), "gold", "t", ["part"]).count() == 0


def test_census_snapshot_continues_its_history(spark, data_root):
    root, source = new_warehouse(spark, "census"), f"{data_root}/sf0.001"
    first = jobs.census_history_snapshot(spark, source, "2021-05-01 00:00:00", root).count()
    again = jobs.census_history_snapshot(spark, source, "2021-06-01 00:00:00", root)
    assert again.count() == first and {r[0] for r in again.select("valid_from").distinct().collect()} == {dt.datetime(2021, 5, 1)}


def test_review_sentiment_by_hand(spark):
    reviews = spark.createDataFrame(
        [(1, 7, "2020-05-03", "GREAT,great view"), (1, 7, "2020-05-03", "GREAT,great view"), (2, 7, "4/5/2020", "dirty. Great?"),
         (3, 7, "2020-06-01", "dirty"), (4, 7, "", "great"), (5, 8, "2020-05-01", "great"), (6, 7, "2020-06-02", None)],
        "REVIEW_ID bigint, LISTING_ID bigint, REVIEW_DATE string, COMMENTS string",
    )
    many = [(f"unused{i}", 1) for i in range(6000)]
    words = spark.createDataFrame([("great", 2), ("dirty", -3), *many], "WORD string, SCORE bigint")
    latest = spark.createDataFrame([(7, "north"), (8, "nowhere")], "listing_id bigint, suburb_name string")
    suburbs = spark.createDataFrame([("x", "north"), ("x", "north")], "lga_name string, suburb_name string")
    rows = sorted(map(tuple, review_sentiment(reviews, words, latest, suburbs).collect()))
    assert rows == [("x", dt.date(2020, 5, 1), 2, 1, 1, 0.0, None), ("x", dt.date(2020, 6, 1), 2, 0, 1, -0.5, -0.5)]
