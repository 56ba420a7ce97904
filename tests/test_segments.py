"""Tables in segments: what a change rewrites, and what earlier states hold."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayscope.plans import history, models, staging
from stayscope.sources.segments import SegmentedTable, differing_keys
from stayscope.sources.tables import read_table
from stayscope.streaming.listings import ListingHistoryStream, each_delivery
from tests.compare import assert_same_rows, spark_rows

SCHEMA = StructType().add("id", "long").add("value", "string")


def rows_of(df):
    return sorted(map(tuple, df.collect()))


def files_below(folder) -> dict[str, int]:
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in Path(folder).rglob("part-*.parquet")}


def test_a_change_keeps_other_segments_and_earlier_states(spark, tmp_path):
    table = SegmentedTable(spark, f"{tmp_path}/t", SCHEMA, ["id"], buckets=6)
    assert table.read().count() == 0 and table.states() == []
    first = spark.range(100).select("id", F.lit("a").alias("value"))
    table.replace(first, table.touched(first), "one")
    before = files_below(tmp_path / "t/segments")
    change = spark.createDataFrame([(7, "b")], SCHEMA)
    touched = table.touched(change)
    assert len(touched) == 1
    rest = table.read(buckets=touched).where("id <> 7")
    table.replace(rest.unionByName(change), touched, "two")
    after = files_below(tmp_path / "t/segments")
    assert before.items() <= after.items() and len(after) == len(before) + 1
    again = SegmentedTable(spark, f"{tmp_path}/t", SCHEMA, ["id"], buckets=6)
    assert [note for note, _ in again.states()] == ["one", "two"] and again.changed_buckets(0, 1) == touched
    assert rows_of(again.read(0)) == [(i, "a") for i in range(100)]
    assert rows_of(again.read()) == [(i, "b" if i == 7 else "a") for i in range(100)]


def test_emptied_buckets_and_states_without_rows(spark, tmp_path):
    table = SegmentedTable(spark, f"{tmp_path}/t", SCHEMA, ["id"], buckets=3)
    table.replace(table.read(), set(), "nothing")
    rows = spark.range(20).select("id", F.lit(None).cast("string").alias("value"))
    table.replace(rows, {0, 1, 2}, "rows")
    table.replace(rows.limit(0), {0, 1, 2}, "gone")
    again = SegmentedTable(spark, f"{tmp_path}/t", SCHEMA, ["id"], buckets=3)
    assert [again.read(i).count() for i in range(3)] == [0, 20, 0]
    assert again.position("rows") == 1 and again.position("none") is None


def test_differing_keys_counts_repeats_and_nulls(spark):
    before = spark.createDataFrame([(1, None), (2, "a"), (2, "a"), (3, "x"), (4, "y")], SCHEMA)
    after = spark.createDataFrame([(1, None), (2, "a"), (3, None), (5, "z")], SCHEMA)
    assert rows_of(differing_keys(before, after, ["id"])) == [(2,), (3,), (4,), (5,)]
    assert rows_of(differing_keys(before, after, ["id"], ignored=["value"])) == [(2,), (4,), (5,)]


@pytest.fixture
def deliveries(spark, data_root):
    """The first deliveries of the test table, by time of arrival."""
    raw = read_table(spark, f"{data_root}/sf0.001", "listing_scrapes")
    times = [r[0] for r in raw.select("INGESTED_AT").distinct().orderBy("INGESTED_AT").collect()][:5]
    return raw, times


def expected_history(raw, until):
    delivered = raw.where(F.col("INGESTED_AT") <= F.lit(until))
    return history.listing_history_backfill(models.listing_months(staging.stage_listings(delivered)))


def test_each_state_equals_the_backfill_even_after_a_stop(spark, deliveries, tmp_path, monkeypatch):
    raw, times = deliveries
    batch = raw.where(F.col("INGESTED_AT") <= F.lit(times[-1]))
    job = ListingHistoryStream(spark, f"{tmp_path}/h", buckets=4)
    job._open(raw)
    monkeypatch.setattr(job.history, "replace", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
    # Stops between the two tables of the first delivery.
    with pytest.raises(OSError):
        each_delivery(job._deliver)(batch, 0)
    job = ListingHistoryStream(spark, f"{tmp_path}/h", buckets=4)
    job._open(raw)
    each_delivery(job._deliver)(batch, 0)
    each_delivery(job._deliver)(batch, 0)
    assert len(job.history.states()) == len(times)
    before = None
    for state, time in enumerate(times):
        expected = expected_history(raw, time)
        assert_same_rows(spark_rows(job.history.read(state)), spark_rows(expected.select(*job.history.schema.names)))
        changed = differing_keys(before, expected, ["listing_id"], ["scd_id"]).count() if before is not None else expected.select("listing_id").distinct().count()
        row = job.deliveries().where(F.col("delivered_at") == F.lit(time).cast("timestamp")).first()
        assert tuple(row)[1:] == (expected.count(), changed)
        before = expected


def test_a_late_row_rewrites_one_bucket(spark, deliveries, tmp_path):
    raw, times = deliveries
    job = ListingHistoryStream(spark, f"{tmp_path}/h", buckets=16)
    job._open(raw)
    each_delivery(job._deliver)(raw.where(F.col("INGESTED_AT") == F.lit(times[0])), 0)
    late = raw.where(F.col("INGESTED_AT") == F.lit(times[0])).limit(1)
    late = late.withColumn("PRICE", F.lit("$987.00")).withColumn("SCRAPED_DATE", F.lit("2021-04-30"))
    each_delivery(job._deliver)(late.withColumn("INGESTED_AT", F.lit(times[0] + dt.timedelta(days=50))), 1)
    assert len(job.history.changed_buckets(0, 1)) == 1
    assert job.deliveries().orderBy("delivered_at").collect()[1].changed_listings == 1


def test_a_new_month_leaves_the_files_of_earlier_months(spark, deliveries, tmp_path):
    raw, times = deliveries
    job = ListingHistoryStream(spark, f"{tmp_path}/h", buckets=2)
    job._open(raw)
    each_delivery(job._deliver)(raw.where(F.col("INGESTED_AT") <= F.lit(times[1])), 0)
    for table in (job.months, job.history):
        (_, first), (_, second) = table.states()
        assert first.items() < second.items()
    # Versions that the second month ended are in those files, too.
    assert job.history.read().where("valid_to is not null").count() > 0


def test_a_new_month_reads_no_listing_months_of_earlier_ones(spark, deliveries, tmp_path, monkeypatch):
    raw, times = deliveries
    job = ListingHistoryStream(spark, f"{tmp_path}/h", buckets=2)
    job._open(raw)
    each_delivery(job._deliver)(raw.where(F.col("INGESTED_AT") == F.lit(times[0])), 0)
    earlier, taken, read = set(job.months.states()[0][1]), set(), job.months.read
    monkeypatch.setattr(job.months, "read", lambda state=None, buckets=None: taken.update(buckets) or read(state, buckets))
    each_delivery(job._deliver)(raw.where(F.col("INGESTED_AT") == F.lit(times[1])), 1)
    assert taken and not taken & earlier
    assert_same_rows(spark_rows(job.history.read()), spark_rows(expected_history(raw, times[1]).select(*job.history.schema.names)))
