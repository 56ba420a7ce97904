"""The command-line entry runs a job and writes its result."""

from __future__ import annotations

import tempfile
from pathlib import Path

import duckdb

from stayscope import jobs
from stayscope.__main__ import available_jobs, main
from tests.compare import assert_same_rows, spark_rows


def test_cli_writes_the_job_result(spark, data_root):
    source = f"{data_root}/sf0.001"
    out = f"{tempfile.mkdtemp(prefix='cli-test-')}/occupancy"
    main(["occupancy_by_area_month", source, out])
    written = spark.read.parquet(out)
    assert_same_rows(spark_rows(written), spark_rows(jobs.occupancy_by_area_month(spark, source)))


def test_cli_lists_only_jobs_returning_frames():
    names = set(available_jobs())
    assert {"neighbourhood_monthly_mart", "listing_history_backfill", "review_sentiment_tracking"} <= names
    assert "month_bounds" not in names
