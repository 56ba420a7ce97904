"""Run one job from the command line and write its result as Parquet, or load raw files.

    spark-submit --py-files stayscope.zip -m stayscope JOB SOURCE_DIR OUTPUT_DIR
    python -m stayscope neighbourhood_monthly_mart /data/landed /data/out/mart

SOURCE_DIR holds the landed tables; OUTPUT_DIR receives the result. Two commands
start from CSV files instead, and write a warehouse:

    python -m stayscope ingest /data/incoming/listings /data/warehouse
    python -m stayscope refresh /data/incoming /data/warehouse

``ingest`` lands the listing files that it has not landed before. ``refresh``
lands everything and builds every layer: the lookup files are those named after
their table (``lga_codes.csv``), all others are monthly listing files.
"""

from __future__ import annotations

import argparse
import datetime as dt
import inspect

from pyspark.sql import DataFrame, SparkSession

from stayscope import jobs
from stayscope.plans.refresh import run_full_refresh
from stayscope.session import build_session
from stayscope.sources.landing import CsvFile
from stayscope.sources.tables import SOURCE_TABLES
from stayscope.streaming.ingest import IncrementalIngest


def ingest(spark: SparkSession, files_dir: str, warehouse: str) -> None:
    IncrementalIngest(spark, files_dir, warehouse, f"{warehouse}/_checkpoints/ingest").run_available()


def refresh(spark: SparkSession, files_dir: str, warehouse: str) -> None:
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").load(files_dir)
    listings, lookups = [], {}
    for path in sorted(r["path"] for r in found.select("path").collect()):
        folder, base = path.rsplit("/", 2)[1:]
        table = base.removesuffix(".csv")
        if table in SOURCE_TABLES:
            lookups[table] = CsvFile(path, base)
        else:
            listings.append(CsvFile(path, f"{folder}/{base}"))
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    run_full_refresh(spark, listings, lookups, warehouse, as_of=now).show(100, truncate=False)


FILE_COMMANDS = {"ingest": ingest, "refresh": refresh}


def available_jobs() -> dict:
    return {
        name: fn
        for name, fn in vars(jobs).items()
        if inspect.isfunction(fn)
        and fn.__module__ == jobs.__name__
        and list(inspect.signature(fn).parameters)[:2] == ["spark", "source_dir"]
        and inspect.signature(fn).return_annotation in ("DataFrame", DataFrame)
    }


def main(argv: list[str] | None = None) -> None:
    choices = available_jobs()
    parser = argparse.ArgumentParser(prog="stayscope", description="Run a stayscope job and write its result.")
    parser.add_argument("job", choices=[*FILE_COMMANDS, *sorted(choices)])
    parser.add_argument("source_dir", help="folder of landed Parquet tables, or of CSV files")
    parser.add_argument("output_dir", help="where to write the result or the warehouse")
    parser.add_argument("--master", default=None, help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    if args.job in FILE_COMMANDS:
        FILE_COMMANDS[args.job](spark, args.source_dir, args.output_dir.rstrip("/"))
        return
    choices[args.job](spark, args.source_dir).write.mode("overwrite").parquet(args.output_dir)


if __name__ == "__main__":
    main()
