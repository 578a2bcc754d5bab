"""Jobs that load the CSV exports archived in a data folder's ``landing_files`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studytrail.functions.columns import union_by_name
from studytrail.session import scratch_folder
from studytrail.sources.csv_exports import (
    CsvExports,
    table_name_from_path,
    unpack_files,
)
from studytrail.sources.csv_profiles import profile_tables
from studytrail.sources.schemas import (
    EXPORT_SCHEMAS,
    LANDING_FILES,
    MESSAGES,
    ROSTER,
    SOURCES,
)
from studytrail.sources.tables import read_table
from studytrail.storage.warehouse import Warehouse


def load_csv_folders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load all exports into one table per file name and return each file's load status."""
    folder = scratch_folder(spark, "exports")
    rejected_paths = unpack_files(read_table(spark, data_dir, LANDING_FILES), folder)
    exports = CsvExports.find(spark, folder)
    exports.load(Warehouse(spark, output))
    skipped = rejected_paths.withColumns(
        {"status": lit("skipped"), "rows_loaded": lit(0)}
    )
    return union_by_name([exports.report().drop("problem"), skipped])


def load_csv_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exported messages with their quoted JSON payloads intact."""
    return _load_source(spark, data_dir, output, MESSAGES)


def load_csv_roster(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the exported rosters, preserving IDs and phone numbers as strings."""
    return _load_source(spark, data_dir, output, ROSTER)


def load_csv_other_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load files other than the four sources into typed tables and profile their columns."""
    folder = scratch_folder(spark, "exports")
    files = read_table(spark, data_dir, LANDING_FILES)
    unpack_files(files.where(~table_name_from_path("path").isin(*SOURCES)), folder)
    return profile_tables(
        CsvExports.find(spark, folder).load_others(Warehouse(spark, output))
    )


def infer_csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each loaded file's column types to detect schema drift between exports."""
    folder = scratch_folder(spark, "exports")
    unpack_files(read_table(spark, data_dir, LANDING_FILES), folder)
    return CsvExports.find(spark, folder).column_types()


def _load_source(
    spark: SparkSession, data_dir: str, output: str | None, name: str
) -> DataFrame:
    folder = scratch_folder(spark, "exports")
    files = read_table(spark, data_dir, LANDING_FILES)
    unpack_files(files.where(table_name_from_path("path") == name), folder)
    tables = CsvExports.find(spark, folder).load(Warehouse(spark, output), [name])
    return tables[name].select("path", *EXPORT_SCHEMAS[name].names)
