"""Every job that has reference SQL returns exactly the rows the SQL states."""

from __future__ import annotations

import pytest

from stayscope import jobs
from stayscope.plans.reference_sql import available, reference_sql
from stayscope.sources.tables import SOURCE_TABLES
from tests.compare import assert_same_rows, duckdb_rows, spark_rows

SCALES = ["odd", "sf0.001"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", available())
def test_job_matches_reference_sql(spark, data_root, name, scale):
    source_dir = f"{data_root}/{scale}"
    df = getattr(jobs, name)(spark, source_dir)
    cols, expected = duckdb_rows(reference_sql(name), source_dir, SOURCE_TABLES)
    assert df.columns == cols
    assert_same_rows(spark_rows(df), expected)
