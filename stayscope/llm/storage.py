"""Tables that a job writes on its way, in the folder shared by the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame

from stayscope.session import new_warehouse


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` below the shared folder and return it read back.

    What follows no longer depends on the executors that computed it, and
    nothing is computed twice when several steps read it.
    """
    path = new_warehouse(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def task_count(df: DataFrame) -> int:
    """How many tasks the session deals a shuffle out to."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
