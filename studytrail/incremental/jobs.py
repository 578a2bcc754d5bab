"""Jobs that ingest the logs in a data directory as a series of incremental batches."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from studytrail.functions.times import days, time_literal
from studytrail.incremental import bronze, history
from studytrail.incremental.engagement import open_merged_mart
from studytrail.incremental.loads import index_loads
from studytrail.incremental.restatements import find_restatements
from studytrail.session import run_concurrently
from studytrail.sources.schemas import LOGS
from studytrail.sources.tables import (
    Logs,
    read_logs,
    read_with_all_columns,
    size_tasks_by_tables,
)
from studytrail.storage.warehouse import Warehouse


def bronze_incremental_append(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append each log's weekly batches to bronze exactly once and report table growth.

    The last batch is replayed to simulate a retry after a lost acknowledgement; the replay is a
    no-op. A later run with the same ``output`` resumes where this one ended.
    """
    warehouse = Warehouse(spark, output)

    def ingest_log(log_name: str) -> DataFrame:
        log_df = read_with_all_columns(spark, data_dir, log_name)
        table = bronze.get_append_table(warehouse, log_name)
        cutoffs = bronze.get_weekly_cutoffs(log_df) or [datetime.min]
        index = index_loads([log_df], cutoffs)
        for cutoff in cutoffs + cutoffs[-1:]:
            bronze.append_until(table, log_df, cutoff, index)
        return table.read()

    return bronze.growth_by_week(
        Logs(*run_concurrently(spark, ingest_log, LOGS)).stacked()
    )


@size_tasks_by_tables(*LOGS)
def engagement_incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the engagement mart as of two weeks ago, then merge each later weekly batch.

    A later run with the same ``output`` merges only newly loaded rows.
    """
    logs = read_logs(spark, data_dir)
    mart = open_merged_mart(Warehouse(spark, output))
    latest_load = logs.latest_load()
    cutoffs = [
        latest_load - timedelta(days=days_ago) if latest_load else datetime.min
        for days_ago in (14, 7, 0)
    ]
    index = index_loads(logs, cutoffs)
    for cutoff in cutoffs:
        mart.merge_until(logs, cutoff, index)
    return mart.read()


@size_tasks_by_tables(*LOGS)
def engagement_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every weekly version of the engagement mart's rows, to reproduce any past report."""
    versions = history.build_engagement_history(read_logs(spark, data_dir))
    return Warehouse(spark, output).replace_table("history", "engagement", versions)


def late_row_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement rows published a week ago that were invalidated by late-arriving data."""
    logs = read_logs(spark, data_dir)
    return find_restatements(
        logs, published_at=time_literal(logs.latest_load()) - days(7)
    )
