"""Streaming ingestion of exported CSV files into the bronze layer."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from studytrail.privacy.erased import register_erasure_filter
from studytrail.session import shared_folder, scoped_materializer
from studytrail.sources.csv_exports import CsvExports, table_name_from_path
from studytrail.sources.export_files import list_files
from studytrail.sources.schemas import EXPORT_SCHEMAS
from studytrail.storage.folder import HadoopDirectory
from studytrail.storage.table import Result, VersionedTable
from studytrail.storage.warehouse import Warehouse
from studytrail.streaming.live_table import NO_FILE_AGE_LIMIT, LiveTable

_MANIFEST_SCHEMA = "path string, size bigint"


class LiveCsvIngest(LiveTable[str]):
    """Ingests each ``SCHOOL/table_name.csv`` file in an export folder exactly once.

    The source passed to ``start`` or ``catch_up`` is the export folder. Files must be placed there
    atomically, for example by renaming.

    Spark's file source treats brackets and colons in folder names as pattern syntax and skips
    empty files, so the query streams a manifest of file paths instead. The manifest is refreshed
    on each start; call ``announce`` to refresh it while the query is running.
    """

    def __init__(self, spark: SparkSession, path: str, table_name: str) -> None:
        super().__init__(spark, path)
        self._table_name = table_name
        self._folder = ""
        self._records = VersionedTable(spark, f"{path}/records")
        self._report = VersionedTable(spark, f"{path}/report")
        self.result = Result(self._records)

    def read(self) -> DataFrame:
        if self._records.exists():
            return self._records.read()
        fields = [
            StructField("path", StringType()),
            *EXPORT_SCHEMAS.get(self._table_name, ()),
        ]
        return self.spark.createDataFrame([], StructType(fields))

    def results(self, name: str) -> dict[str, Result]:
        return {name: self.result, f"{name}_report": Result(self._report)}

    def report(self) -> DataFrame:
        """Return the ingestion status of each file processed so far, with any failure reason."""
        return self._report.read()

    def announce(self) -> None:
        """Add newly arrived files to the manifest."""
        root = HadoopDirectory(self.spark, self.path)
        files_df = list_files(self.spark, self._folder).where(
            table_name_from_path("path") == self._table_name
        )
        if root.exists("manifest"):
            manifest_df = self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
                f"{self.path}/manifest/*"
            )
            files_df = files_df.join(manifest_df, "path", "left_anti")
        with scoped_materializer(self.spark) as materialize:
            if not (new_files_df := materialize(files_df)).isEmpty():
                root.publish_folder(
                    f"manifest/{uuid.uuid4().hex}", new_files_df.write.parquet
                )

    def prepare(self, source: str) -> DataFrame:
        self._folder = HadoopDirectory(self.spark, source).location
        self.announce()
        return self.spark.readStream.load(
            f"{self.path}/manifest/*", "parquet", _MANIFEST_SCHEMA, **NO_FILE_AGE_LIMIT
        )

    def write_batch(self, batch_df: DataFrame, label: str) -> None:
        with HadoopDirectory(
            self.spark, shared_folder(self.spark)
        ).temporary_subfolder() as tmp_dir:
            exports = CsvExports(batch_df, self._folder, scratch=tmp_dir)
            self._records.append(exports.read(self._table_name), label)
            self._report.append(exports.report(), label)


def open_csv_ingest(warehouse: Warehouse, source: str) -> LiveCsvIngest:
    """Open the CSV ingestion table for a source, registered as ``bronze.landed_SOURCE``."""
    name = f"landed_{source}"
    live_table = LiveCsvIngest(warehouse.spark, warehouse.path("bronze", name), source)
    if source in EXPORT_SCHEMAS:
        register_erasure_filter(warehouse, live_table.result.table)
    for result_name, result in live_table.results(name).items():
        warehouse.keep_published("bronze", result_name, result)
    return live_table
