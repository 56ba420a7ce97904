"""Tables kept as numbered versions, each a complete Parquet folder.

Plain Parquet cannot be overwritten while it is being read, and has no
transactional merge. A versioned table therefore writes every new state to
a fresh folder and, only after that write has committed, appends one row to
a small manifest. Readers take the newest version the manifest lists, so a
job stopped mid-write leaves an unlisted folder and restarts from the last
complete version.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

MANIFEST_SCHEMA = "version int, path string, note string, written_at timestamp"


class VersionedTable:
    """A table written as numbered versions; one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Newest version this writer knows of; read from the manifest once.
        self._version: int | None = None

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_version(self) -> int:
        if self._version is None:
            manifest = self._manifest()
            top = None if manifest is None else manifest.agg(F.max("version").alias("v")).collect()[0]["v"]
            self._version = int(top or 0)
        return self._version

    def latest(self) -> DataFrame | None:
        """The newest complete version, or None before the first write."""
        version = self.latest_version()
        if version == 0:
            return None
        return self.spark.read.parquet(self.version_path(version))

    def version_path(self, version: int) -> str:
        return f"{self.root}/v{version:06d}"

    def write(self, df: DataFrame, note: str = "", partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the next version, record it, and return it read back."""
        version = self.latest_version() + 1
        path = self.version_path(version)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        entry = self.spark.createDataFrame(
            [(version, path, note, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
            MANIFEST_SCHEMA,
        )
        entry.coalesce(1).write.mode("append").parquet(self.manifest_path)
        self._version = version
        return self.spark.read.parquet(path).select(*df.columns)
