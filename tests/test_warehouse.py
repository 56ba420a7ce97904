"""The stored warehouse: tables under fixed names, and files taken back."""

from __future__ import annotations

import pytest

from stayscope.plans import refresh
from stayscope.sources.tables import partition_folder
from tests.compare import spark_rows

AS_OF = "2021-05-01 00:00:00"
JULY = "listings/07_2020.csv"


def contents(spark):
    """All rows by table name, as another session reads them; when a history
    was written doesn't matter."""
    other = spark.newSession()
    return {name: spark_rows(other.table(f"{layer}.{name}")) for layer, names in refresh.TABLES.items() for name in names}


def test_partition_folders_are_those_that_spark_writes(spark, tmp_path):
    values = ["plain", "a/b:c=d", "50% #1?", "x'y\"z", "[1]{2}^*", "tab\there", "é ü", None]
    spark.createDataFrame([(1, v) for v in values], "n int, v string").write.partitionBy("v").parquet(f"{tmp_path}/t")
    assert {p.name for p in (tmp_path / "t").iterdir() if p.is_dir()} == {partition_folder(v=v) for v in values}
