"""Reports per delivery against a full report over all rows so far."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stayscope import jobs
from stayscope.operators.quality import run_checks
from stayscope.plans import models, staging
from stayscope.plans.checks import DECLARED_CHECKS
from stayscope.sources.tables import read_table
from stayscope.streaming.listings import each_delivery
from stayscope.streaming.quality import QualityReportStream


def full_report(raw, lookups):
    staged = staging.stage_listings(raw)
    months = models.listing_months(staged)
    fact = models.listing_fact(models.with_revenue(months), lookups["stg_lga_suburb"], lookups["dim_lga_profile"])
    tables = {**lookups, "stg_listings": staged, "dim_listings": models.listing_dimension(months), "fact": fact}
    return {tuple(r)[:3]: (r.failures, r.passed) for r in run_checks(tables, DECLARED_CHECKS).collect()}


def test_each_report_equals_a_full_one_even_after_a_stop(spark, data_root, tmp_path, monkeypatch):
    source = f"{data_root}/sf0.001"
    raw, lookups = read_table(spark, source, "listing_scrapes"), jobs.lookup_tables(spark, source)
    # A suburb in two areas makes repeated keys in the fact; a late row can mend a missing price.
    twice = raw.groupBy("LISTING_NEIGHBOURHOOD").count().orderBy(F.desc("count")).first()[0].strip().lower()
    lookups["stg_lga_suburb"] = lookups["stg_lga_suburb"].unionByName(spark.createDataFrame([("another area", twice)], "lga_name string, suburb_name string"))
    lookups["dim_lga_profile"] = lookups["dim_lga_profile"].unionByName(lookups["dim_lga_profile"].limit(1).withColumns({"lga_name": F.lit("Another area"), "lga_code": F.lit(None).cast("int")}))
    lookups = {name: df.cache() for name, df in lookups.items()}
    times = [r[0] for r in raw.select("INGESTED_AT").distinct().orderBy("INGESTED_AT").collect()][:4]
    batch = raw.where(F.col("INGESTED_AT") <= F.lit(times[-1]))

    def opened():
        job = QualityReportStream(spark, str(tmp_path), lookups, buckets=3)
        job.open(raw)
        return job

    job = opened()
    each_delivery(job._deliver)(raw.where(F.col("INGESTED_AT") == F.lit(times[0])), 0)
    monkeypatch.setattr(job.reports, "replace", lambda *args: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        each_delivery(job._deliver)(batch, 1)
    job = opened()
    each_delivery(job._deliver)(batch, 1)
    found, before = job.result().collect(), {}
    assert len(found) == 16 * len(times)
    for time in times:
        expected = full_report(raw.where(F.col("INGESTED_AT") <= F.lit(time)), lookups)
        mine = [r for r in found if r.delivered_at == time]
        assert {(r.model, r.column_name, r.check): (r.failures, r.passed) for r in mine} == expected
        assert all(r.new_failures == r.failures - before.get((r.model, r.column_name, r.check), 0) for r in mine)
        before = {key: n for key, (n, _) in expected.items()}
    assert before["fact", "listing_id,month_year", "unique"] > 0 and before["fact", "lga_code", "not_null"] > 0
