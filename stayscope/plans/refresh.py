"""From raw files to bronze, silver, gold, change histories and quality checks.

Every layer table is written below one warehouse folder and read back, so each
later step starts from stored data, and stands in the catalog under a fixed
name, ``silver.stg_listings``. Tables built from listings are stored by month:
after a change to some months, only those are built again. A second run over
the same files rewrites the same tables; the histories of the lookups take
their snapshot only when ``as_of`` is newer than what they already hold.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.operators import scd2
from stayscope.operators.quality import run_checks
from stayscope.plans import history, marts, models, staging
from stayscope.plans.checks import DECLARED_CHECKS
from stayscope.sources.landing import CsvFile, empty_files, file_months, land_listing_files, land_lookup_file, read_bronze_listings
from stayscope.sources.tables import publish, publish_view, register_table, replace_partition, table_path
from stayscope.sources.versions import VersionedTable

# Every table of the warehouse, by layer.
TABLES = {
    "bronze": ("listings", "lga_codes", "lga_suburbs", "census_g01", "census_g02"),
    "silver": (
        "stg_listings", "stg_census", "stg_lga_codes", "stg_lga_suburb",
        "listings_snapshot", "census_snapshot", "lga_suburb_snapshot",
    ),
    "gold": (
        "dim_listings", "dim_lga_profile", "fact",
        "dm_listing_neighbourhood", "dm_property_type", "dm_host_neighbourhood", "quality_report",
    ),
}
HISTORIES = ("listings_snapshot", "census_snapshot", "lga_suburb_snapshot")
PARTITIONS = {
    "listings": ("month_year", "source_file"),
    "stg_listings": ("month_year",),
    "dim_listings": ("month_year",),
    "fact": ("month_year",),
}
# Rows of files that were taken back, outside the layers' own tables.
WITHDRAWN = "withdrawn_listings"


def _snapshot(table: VersionedTable, batch: DataFrame, keys, checked, as_of) -> DataFrame:
    current = table.latest()
    if current is not None:
        applied = current.agg(F.coalesce(F.max("valid_from") >= scd2.timestamp(as_of), F.lit(False))).collect()[0][0]
        if applied:
            return current
    return table.write(scd2.merge(current, batch, keys, checked, as_of), note=str(as_of))


def _publish_months(df: DataFrame, root: str, layer: str, name: str, months: Sequence[dt.date | None] | None) -> DataFrame:
    """Publish a table stored by month, whole or only some months of it."""
    if months is None:
        return publish(df, root, layer, name, partition_by=["month_year"])
    for month in months:
        replace_partition(df.where(F.col("month_year").eqNullSafe(F.lit(month).cast("date"))), root, layer, name, month_year=month)
    return df.sparkSession.read.schema(df.schema).parquet(table_path(root, layer, name)).select(*df.columns)


def register_warehouse(spark: SparkSession, root: str) -> None:
    """Put every table below ``root`` in the catalog under its fixed name.

    ``run_full_refresh`` does so itself; call it in a new application whose
    catalog doesn't outlive the session.
    """
    for layer, names in TABLES.items():
        for name in names:
            path = table_path(root, layer, name)
            if name in HISTORIES:
                versions = VersionedTable(spark, path)
                path = versions.version_path(versions.latest_version())
            stored = read_bronze_listings(spark, root) if name == "listings" else spark.read.parquet(path)
            register_table(stored, path, layer, name, PARTITIONS.get(name, ()))
            if layer == "gold":
                # In this session, reports may leave out the layer.
                publish_view(spark.table(f"gold.{name}"), name)


def warehouse_rows(spark: SparkSession) -> DataFrame:
    """Layer, name and rows of every table, as read by name."""
    counts = [(layer, name, spark.table(f"{layer}.{name}").count()) for layer, names in TABLES.items() for name in names]
    return spark.createDataFrame(counts, "layer string, table_name string, rows bigint")


def build_layers(spark: SparkSession, root: str, as_of: str, months: Sequence[dt.date | None] | None = None) -> None:
    """Build silver, gold and the histories from bronze, and register all tables.

    With ``months``, the tables stored by month are rebuilt for these only; the
    other months must have been built before.
    """
    raw = {name: spark.read.parquet(table_path(root, "bronze", name)) for name in TABLES["bronze"][1:]}
    staged = staging.stage_listings(read_bronze_listings(spark, root).withColumnRenamed("source_file", "SOURCE_FILE"))
    stg_listings = _publish_months(staged, root, "silver", "stg_listings", months)
    stg_census = publish(staging.stage_census(raw["census_g01"], raw["census_g02"]), root, "silver", "stg_census")
    stg_codes = publish(staging.stage_lga_codes(raw["lga_codes"]), root, "silver", "stg_lga_codes")
    stg_suburbs = publish(staging.stage_lga_suburbs(raw["lga_suburbs"]), root, "silver", "stg_lga_suburb")

    # Stored once: the history, the dimension and the fact all start from it.
    latest = _publish_months(models.listing_months(stg_listings), root, "work", "listing_months", months)
    listing_table = VersionedTable(spark, f"{root}/silver/listings_snapshot")
    listing_table.write(history.listing_history_backfill(latest), note="backfill")
    _snapshot(VersionedTable(spark, f"{root}/silver/census_snapshot"), stg_census.select(*staging.CENSUS_COLUMNS),
              history.CENSUS_KEY, history.CENSUS_CHECKED, as_of)
    accepted, rejected = history.split_suburb_batch(stg_suburbs)
    publish(rejected, root, "silver", "lga_suburb_rejected")
    _snapshot(VersionedTable(spark, f"{root}/silver/lga_suburb_snapshot"), accepted,
              history.SUBURB_KEY, history.SUBURB_CHECKED, as_of)

    dim_listings = _publish_months(models.listing_dimension(latest), root, "gold", "dim_listings", months)
    profile = publish(models.lga_profile(stg_codes, stg_census), root, "gold", "dim_lga_profile")
    joined = models.listing_fact(models.with_revenue(latest), stg_suburbs, profile)
    fact = _publish_months(joined, root, "gold", "fact", months)
    publish(marts.neighbourhood_mart(fact), root, "gold", "dm_listing_neighbourhood")
    publish(marts.property_type_mart(fact), root, "gold", "dm_property_type")
    publish(marts.host_mart(fact), root, "gold", "dm_host_neighbourhood")
    tables = {
        "stg_listings": stg_listings,
        "stg_census": stg_census,
        "stg_lga_codes": stg_codes,
        "stg_lga_suburb": stg_suburbs,
        "dim_lga_profile": profile,
        "dim_listings": dim_listings,
        "fact": fact,
    }
    publish(run_checks(tables, DECLARED_CHECKS), root, "gold", "quality_report")
    register_warehouse(spark, root)


def run_full_refresh(
    spark: SparkSession,
    listing_files: list[CsvFile],
    lookup_files: dict[str, CsvFile],
    root: str,
    as_of: str,
) -> DataFrame:
    """Land, stage, snapshot, model and check; one row per table written: layer, name, rows."""
    land_listing_files(spark, listing_files, root)
    for name, file in lookup_files.items():
        land_lookup_file(spark, file, root, name)
    build_layers(spark, root, as_of)
    return warehouse_rows(spark)


def land_and_refresh(spark: SparkSession, listing_files: list[CsvFile], root: str, as_of: str) -> DataFrame:
    """Land new or corrected listing files into a built warehouse and bring
    every layer up to date, rebuilding only these files' months."""
    land_listing_files(spark, listing_files, root)
    build_layers(spark, root, as_of, sorted(set(file_months(spark, [f.name for f in listing_files]).values()), key=str))
    return warehouse_rows(spark)


def withdraw_file(spark: SparkSession, name: str, root: str, as_of: str) -> DataFrame:
    """Take the listing file ``name`` back out of every layer, as if it had
    never arrived: each table's layer, name, ``rows_before`` and ``rows_after``.

    Its rows move to ``bronze/withdrawn_listings``. Its month is built again
    from the files that remain; rows that the file's had replaced count again.
    A run that stopped halfway is completed by the next. A file that isn't
    there changes nothing, and landing it again restores every table.
    """
    register_warehouse(spark, root)
    before = warehouse_rows(spark).withColumnRenamed("rows", "rows_before")
    rows = read_bronze_listings(spark, root).where(F.col("source_file") == name)
    # Copied first: whatever happens next, the rows exist somewhere.
    if not rows.isEmpty():
        replace_partition(rows, root, "bronze", WITHDRAWN, source_file=name)
        empty_files(spark, [name], root)
    build_layers(spark, root, as_of, list(file_months(spark, [name]).values()))
    after = warehouse_rows(spark).withColumnRenamed("rows", "rows_after")
    return before.join(after, ["layer", "table_name"])
