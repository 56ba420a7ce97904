"""Silent listings against a plain replay of all deliveries."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from stayscope.streaming.listings import each_delivery
from stayscope.streaming.silence import ListingSilenceStream


def expected(deliveries):
    """Alerts of (listing, month) lists in order of arrival."""
    last, newest, silent, alerts = {}, None, set(), []
    for at, rows in deliveries:
        for listing, month in rows:
            last[listing] = max(last.get(listing, month), month)
            newest = max(newest or month, month)
        now = {i for i, m in last.items() if newest - m >= 3}
        alerts += [(i, last[i], newest, at) for i in now - silent]
        silent = now
    return sorted(alerts)


def date(month):
    return dt.date(2020 + month // 12, month % 12 + 1, 1)


@pytest.mark.parametrize("seed", [1, 2])
def test_alerts_equal_a_replay_with_stops(spark, tmp_path, monkeypatch, seed):
    pick = random.Random(seed)
    # Deliveries made up for the test: mostly the next month, some late ones.
    deliveries = []
    for i in range(12):
        month = i if pick.random() < 0.7 else pick.randint(0, i)
        rows = [(listing, month) for listing in range(15) if pick.random() < 0.35]
        deliveries.append((dt.datetime(2021, 1, 1 + i, 2), rows * pick.randint(1, 2)))
    rows = [(i, f"listings/{m % 12 + 1:02d}_{2020 + m // 12}.csv", at) for at, some in deliveries for i, m in some]
    table = spark.createDataFrame(rows, "LISTING_ID long, SOURCE_FILE string, INGESTED_AT timestamp_ntz").cache()
    cut = deliveries[6][0]
    job = ListingSilenceStream(spark, str(tmp_path), buckets=3)
    each_delivery(job._deliver)(table.where(F.col("INGESTED_AT") < F.lit(cut)), 0)
    # A stop after the alerts are written and before the months are recorded.
    job = ListingSilenceStream(spark, str(tmp_path), buckets=3)
    monkeypatch.setattr(job.months, "replace", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        each_delivery(job._deliver)(table, 1)
    job = ListingSilenceStream(spark, str(tmp_path), buckets=3)
    each_delivery(job._deliver)(table, 1)
    found = [tuple(r) for r in job.result().collect()]
    assert sorted(found) == [(i, date(last), date(newest), at) for i, last, newest, at in expected([d for d in deliveries if d[1]])]


def test_batches_in_memory_hold_only_what_is_read(spark, tmp_path, monkeypatch):
    # A made-up delivery with a column that no alert needs.
    rows = [(1, "listings/01_2020.csv", dt.datetime(2020, 2, 1), "long text")]
    table = spark.createDataFrame(rows, "LISTING_ID long, SOURCE_FILE string, INGESTED_AT timestamp_ntz, DESCRIPTION string")
    table.write.parquet(f"{tmp_path}/in")
    job, columns = ListingSilenceStream(spark, f"{tmp_path}/w", buckets=1), []
    monkeypatch.setattr(job, "_deliver", lambda batch, note: columns.append(batch.columns))
    job.run(spark.readStream.schema(table.schema).parquet(f"{tmp_path}/in"))
    assert columns == [["LISTING_ID", "SOURCE_FILE", "INGESTED_AT"]]
