"""Exactly-once appends of log batches to bronze tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from studytrail.functions.times import week_start
from studytrail.incremental import marks
from studytrail.incremental.loads import NO_INDEX, LoadIndex
from studytrail.plans.layers import bronze_name
from studytrail.privacy.erased import register_erasure_filter
from studytrail.storage.table import Result, VersionedTable
from studytrail.storage.warehouse import Warehouse


def get_append_table(warehouse: Warehouse, log_name: str) -> VersionedTable:
    """Return a log's incremental bronze table, published under ``get_append_table_name``.

    It is separate from the table that a full refresh overwrites, because appending a batch to that
    table would duplicate its rows.
    """
    table = warehouse.table("bronze", get_append_table_name(log_name))
    register_erasure_filter(warehouse, table)
    warehouse.keep_published("bronze", get_append_table_name(log_name), Result(table))
    return table


def get_append_table_name(log_name: str) -> str:
    """Return the bronze table name that ``get_append_table`` uses for a log."""
    return f"{bronze_name(log_name)}_appended"


def get_weekly_cutoffs(log_df: DataFrame) -> list[datetime]:
    """Return the latest load time in each calendar week of a log, in ascending order."""
    weeks = log_df.groupBy(week_start("loaded_at")).agg(F.max("loaded_at").alias("end"))
    return sorted(week.end for week in weeks.collect())


def append_until(
    table: VersionedTable,
    log_df: DataFrame,
    cutoff: datetime,
    index: LoadIndex = NO_INDEX,
) -> None:
    """Append rows loaded up to ``cutoff`` that are not yet in the table, as a single batch.

    If an ``index`` of the log is provided, only files that overlap the batch are read.
    """
    if batch := marks.get_next_batch(log_df, table.last_label(), cutoff, index.sizes):
        table.append(batch.rows(index.narrow(log_df, batch), table.read), batch.mark)


def growth_by_week(bronze_df: DataFrame) -> DataFrame:
    """Return weekly row counts and running totals per table from the unioned bronze tables."""
    week_window = Window.partitionBy("table_name").orderBy("load_week")
    return (
        bronze_df.groupBy("table_name", week_start("loaded_at").alias("load_week"))
        .agg(count("*").alias("rows_appended"))
        .withColumn("total_rows", F.sum("rows_appended").over(week_window))
    )
