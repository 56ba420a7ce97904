"""Streamed deliveries, with a stop and restart, give the same results as the batch jobs."""

from __future__ import annotations

import os
import shutil
import tempfile
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.plans import history, models
from stayscope.sources.tables import read_table
from stayscope.streaming import listings
from stayscope.streaming.ingest import IncrementalIngest
from stayscope.streaming.listings import HISTORY_OUTPUT, ListingHistoryStream, LoadAudit, NeighbourhoodMartStream
from tests.compare import assert_same_rows, spark_rows

SCALE = "sf0.001"


@pytest.fixture(scope="module")
def deliveries(spark, data_root):
    """One Parquet file per arrival time, oldest first (written for the test)."""
    raw = read_table(spark, f"{data_root}/{SCALE}", "listing_scrapes")
    root = Path(tempfile.mkdtemp(prefix="stream-test-"))
    arrivals = [r[0] for r in raw.select("INGESTED_AT").distinct().orderBy("INGESTED_AT").collect()]
    raw.withColumn("_at", F.date_format("INGESTED_AT", "yyyyMMddHHmmss")).write.partitionBy("_at").parquet(str(root / "parts"))
    files = []
    for at in arrivals:
        folder = root / "parts" / f"_at={at.strftime('%Y%m%d%H%M%S')}"
        files.extend(sorted(folder.glob("part-*.parquet")))
    return raw.schema, files


def stream_in_two_waves(spark, schema, files, run):
    incoming = Path(tempfile.mkdtemp(prefix="stream-in-"))
    half = len(files) // 2
    for wave in (files[:half], files[half:]):
        for i, f in enumerate(wave, start=files.index(wave[0])):
            target = incoming / f"delivery-{i:05d}.parquet"
            shutil.copy(f, target)
            os.utime(target, (1_600_000_000 + i, 1_600_000_000 + i))
        run(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(str(incoming)))


def test_streamed_mart_equals_batch_mart(spark, data_root, deliveries):
    schema, files = deliveries
    source = f"{data_root}/{SCALE}"
    job = NeighbourhoodMartStream(spark, tempfile.mkdtemp(prefix="mart-"), jobs.staged_suburbs(spark, source), jobs.lga_profile(spark, source))
    stream_in_two_waves(spark, schema, files, job.run)
    expected = jobs.neighbourhood_monthly_mart(spark, source)
    assert_same_rows(spark_rows(job.result().select(*expected.columns)), spark_rows(expected))


def test_streamed_mart_lands_whole_rows_without_keeping_them_in_memory(spark, data_root, deliveries, tmp_path, monkeypatch):
    schema, files = deliveries
    source = f"{data_root}/{SCALE}"
    (tmp_path / "in").mkdir()
    shutil.copy(files[0], tmp_path / "in" / "delivery-0.parquet")
    land, kept = listings.land_batch, []

    def watched(batch, *args):
        kept.append(batch.storageLevel.useMemory or batch.storageLevel.useDisk)
        land(batch, *args)

    monkeypatch.setattr(listings, "land_batch", watched)
    job = NeighbourhoodMartStream(spark, f"{tmp_path}/w", jobs.staged_suburbs(spark, source), jobs.lga_profile(spark, source))
    opened = lambda: spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
    job.run(opened())
    months = job.result().select("month_year").distinct().count()
    # A delivery without rows changes nothing.
    spark.createDataFrame([], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    job.run(opened())
    assert kept == [False, False]
    assert job.result().select("month_year").distinct().count() == months > 0
    assert set(listings.read_landed(spark, job.landed).columns) == {*schema.names, "month_year"}


def test_streamed_history_equals_backfill(spark, data_root, deliveries):
    schema, files = deliveries
    job = ListingHistoryStream(spark, tempfile.mkdtemp(prefix="history-"))
    stream_in_two_waves(spark, schema, files, job.run)
    expected = history.listing_history_backfill(models.listing_months(jobs.staged_listings(spark, f"{data_root}/{SCALE}")))
    assert_same_rows(spark_rows(job.result().select(*HISTORY_OUTPUT)), spark_rows(expected.select(*HISTORY_OUTPUT)))


def test_streamed_audit_counts_every_row_once(spark, data_root, deliveries):
    schema, files = deliveries
    job = LoadAudit(spark, tempfile.mkdtemp(prefix="audit-"))
    stream_in_two_waves(spark, schema, files, job.run)
    raw = read_table(spark, f"{data_root}/{SCALE}", "listing_scrapes")
    expected = raw.groupBy(F.col("SOURCE_FILE").alias("source_file")).agg(
        F.count("*").alias("rows_loaded"),
        F.min("INGESTED_AT").cast("timestamp").alias("first_ingested_at"),
        F.max("INGESTED_AT").cast("timestamp").alias("last_ingested_at"),
    )
    assert_same_rows(spark_rows(job.result()), spark_rows(expected))


def test_parts_of_a_file_land_together(spark, tmp_path):
    folder = tmp_path / "in" / "05_2020.csv"
    folder.mkdir(parents=True)
    opened = lambda: IncrementalIngest(spark, f"{tmp_path}/in", f"{tmp_path}/w", f"{tmp_path}/checkpoint", files_per_batch=1)
    for part in ("a", "b"):
        (folder / f"part-{part}.csv").write_text(f"LISTING_ID,NAME\n1,{part}\n2,{part}\n")
    opened().run_available()
    (folder / "part-c.csv").write_text("LISTING_ID,NAME\n3,c\n")
    opened().run_available()
    rows = [(r.source_file, r.LISTING_ID, r.NAME) for r in opened().bronze().collect()]
    assert sorted(rows) == [("05_2020.csv", *r) for r in (("1", "a"), ("1", "b"), ("2", "a"), ("2", "b"), ("3", "c"))]
