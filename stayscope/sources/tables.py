"""Reading the landed source tables and publishing layer tables as Parquet."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

SOURCE_TABLES = ("listing_scrapes", "lga_codes", "lga_suburbs", "census_g01", "census_g02")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One landed table, ``{source_dir}/{name}.parquet``.

    Parquet keeps projection and filter push-down, so callers select only
    the columns they need and the scan reads nothing else.
    """
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Sources:
    """The five raw inputs of the rental analytics."""

    listings: DataFrame
    lga_codes: DataFrame
    lga_suburbs: DataFrame
    census_g01: DataFrame
    census_g02: DataFrame


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    return Sources(*(read_table(spark, source_dir, name) for name in SOURCE_TABLES))


def publish(
    df: DataFrame,
    root: str,
    layer: str,
    name: str,
    partition_by: list[str] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write a layer table as Parquet below ``root`` and return it read back.

    Reading the written files back cuts the lineage, so later steps start
    from stored data instead of recomputing the plan. Overwriting replaces the
    whole table, partitions that ``df`` no longer has included.
    """
    path = table_path(root, layer, name)
    writer = df.write.mode(mode).option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def table_path(root: str, layer: str, name: str) -> str:
    return f"{root.rstrip('/')}/{layer}/{name}"


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Expose ``df`` to SQL in this session under ``name``; it is recomputed whenever it is read."""
    df.createOrReplaceTempView(name)
    return df


# Characters that Spark writes as %XX in the folder names of partitions.
ESCAPED = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]""")
NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(**values: object) -> str:
    """Folder of one partition, ``month_year=2020-05-01/source_file=...``."""
    escape = lambda text: ESCAPED.sub(lambda c: f"%{ord(c[0]):02X}", text)
    return "/".join(f"{name}={NO_VALUE if value is None else escape(str(value))}" for name, value in values.items())


def replace_partition(df: DataFrame, root: str, layer: str, name: str, **values: object) -> None:
    """Make ``df`` the only rows of one partition of a layer table. Unlike a
    dynamic overwrite, this also empties a partition that no row is left for."""
    path = f"{table_path(root, layer, name)}/{partition_folder(**values)}"
    df.drop(*values).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)


def register_table(df: DataFrame, path: str, schema: str, name: str, partition_by: Sequence[str] = ()) -> None:
    """Let every session that shares this one's catalog read the files of
    ``df`` at ``path`` as ``schema.name``.

    The name stays when the files, the columns or the path change. With a
    catalog that outlives the application, such as a Hive metastore, later
    applications find the table too.
    """
    spark, table = df.sparkSession, f"`{schema}`.`{name}`"
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)
    parts = f"PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    folder = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{schema}` LOCATION '{folder.rsplit('/', 1)[0]}'")
    # Only the entry goes: the files of an external table stay.
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet {parts} LOCATION '{folder}'")
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
