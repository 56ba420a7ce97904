"""Continuous landing of new monthly listing files.

A file stream over the landing folder lists new files (the ``binaryFile``
source reads only paths and sizes when the content column is not selected)
and each micro-batch lands its files through the same reader as the batch
load. Progress lives in the stream's checkpoint. Bronze is partitioned by
month and source file and each batch overwrites exactly its files'
partitions, so a batch replayed after a crash rewrites the same rows instead
of adding them again: every file lands exactly once.

A large file may arrive as a folder of part files, ``05_2020.csv/part-0.csv``.
Its parts are landed together under the folder's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stayscope.sources.landing import CsvFile, land_listing_files, read_bronze_listings

INGEST_PARTITIONS = ("month_year", "source_file")
BINARY_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


class IncrementalIngest:
    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        bronze_root: str,
        checkpoint: str,
        files_per_batch: int = 4,
        multi_line: bool = True,
    ):
        self.spark = spark
        self.landing_dir = landing_dir.rstrip("/")
        self.bronze_root = bronze_root
        self.checkpoint = checkpoint
        self.files_per_batch = files_per_batch
        self.multi_line = multi_line

    def _name(self, path: str) -> str:
        marker = self.landing_dir.split("://")[-1].rstrip("/") + "/"
        plain = path.split("://")[-1]
        name = plain.split(marker, 1)[1] if marker in plain else plain.rsplit("/", 1)[-1]
        return name.split(".csv/", 1)[0] + ".csv" if ".csv/" in name else name

    def _with_other_parts(self, paths: list[str]) -> list[str]:
        """``paths`` and all further parts of the same files: a landing replaces
        whole files, and a batch may hold only some of their parts."""
        folders = sorted({folder for path in paths if (folder := path.rsplit("/", 1)[0]).endswith(".csv")})
        if not folders:
            return paths
        parts = self.spark.read.format("binaryFile").option("pathGlobFilter", "*.csv").load(folders).select("path").collect()
        return sorted({*paths, *(r.path for r in parts)})

    def _land_batch(self, batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.select("path").collect())
        if not paths:
            return
        files = [CsvFile(p, self._name(p)) for p in self._with_other_parts(paths)]
        land_listing_files(
            self.spark, files, self.bronze_root, mode="overwrite", multi_line=self.multi_line,
            partition_by=INGEST_PARTITIONS,
        )

    def run_available(self) -> None:
        """Land every file not landed before, then stop; a later call picks up newer files."""
        files = (
            self.spark.readStream.format("binaryFile")
            .schema(BINARY_FILE_SCHEMA)
            .option("pathGlobFilter", "*.csv")
            .option("recursiveFileLookup", "true")
            .option("maxFilesPerTrigger", self.files_per_batch)
            .load(self.landing_dir)
            .select("path")
        )
        query = (
            files.writeStream.foreachBatch(self._land_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def bronze(self) -> DataFrame:
        return read_bronze_listings(self.spark, self.bronze_root)
