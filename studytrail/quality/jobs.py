"""Data quality jobs for the source tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from studytrail.functions.columns import union_by_name
from studytrail.quality import checks, quarantine, timeliness
from studytrail.quality.expectations import RANGE_RULES
from studytrail.quality.suite import run_source_tests
from studytrail.session import materialize
from studytrail.sources.schemas import LOGS, ROSTER
from studytrail.sources.tables import (
    Logs,
    read_logs,
    read_roster,
    read_sources,
    read_table,
    size_tasks_by_tables,
)
from studytrail.storage.warehouse import Warehouse


def dq_source_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the age of each log's latest load and its freshness status."""
    return timeliness.source_freshness(read_logs(spark, data_dir))


def dq_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and unparseable values in the required columns."""
    return checks.run_check_on_tables(
        checks.count_missing_values, read_sources(spark, data_dir)
    )


@size_tasks_by_tables(*LOGS)
def dq_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys per student, distinguishing exact duplicates from conflicting rows."""
    return materialize(
        checks.run_check_on_tables(
            checks.find_duplicate_keys, read_sources(spark, data_dir)
        )
    )


def dq_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the categorical values in the logs that the models don't recognize."""
    return checks.run_check_on_tables(
        checks.find_unknown_values, read_logs(spark, data_dir).by_name()
    )


def dq_orphan_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students in the logs who are missing from the roster, and flag near matches."""
    roster = read_roster(spark, data_dir)
    orphans = checks.find_orphan_students(
        read_logs(spark, data_dir).stacked(), roster, "table_name"
    )
    return checks.with_roster_matches(orphans, roster).drop("roster_id")


def dq_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events with out-of-range progress or a score above the maximum."""
    tables = {name: read_table(spark, data_dir, name) for name in RANGE_RULES}
    return checks.run_check_on_tables(checks.find_out_of_range, tables)


def dq_load_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the days on which a log's load volume is abnormally low or high for the weekday."""
    return timeliness.load_volume(read_logs(spark, data_dir))


def load_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile load delays to show how long late-arriving rows keep changing daily metrics."""
    return timeliness.load_delays(read_logs(spark, data_dir))


@size_tasks_by_tables(*LOGS)
def source_test_suite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run all data quality tests, then write and return one result per test and source."""
    return run_source_tests(
        Warehouse(spark, output), read_sources(spark, data_dir)
    ).verdicts


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split each log into clean and quarantine tables, and count the rows by ``verdict``."""
    sources = read_sources(spark, data_dir)
    clean, rejected = quarantine.split_logs(
        Warehouse(spark, output), Logs.from_tables(sources), sources[ROSTER]
    )
    rows = union_by_name(
        [clean.stacked().withColumn("verdict", lit(quarantine.OK)), rejected.stacked()]
    )
    return rows.groupBy("table_name", "verdict").agg(count("*").alias("row_count"))
