"""Jobs that replay a data folder's tables as a stream, restarting the query between batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, xxhash64

from studytrail.incremental.bronze import get_append_table_name
from studytrail.incremental.engagement import MERGED_ENGAGEMENT
from studytrail.incremental.jobs import (
    bronze_incremental_append,
    engagement_incremental_merge,
)
from studytrail.plans.layers import bronze_name
from studytrail.quality.checks import profile_columns, run_check_on_tables
from studytrail.session import materialize, run_concurrently
from studytrail.sources.csv_exports import unpack_files
from studytrail.sources.schemas import (
    ASSESSMENTS,
    EXPORT_SCHEMAS,
    LANDING_FILES,
    LOGS,
    MESSAGES,
    VIDEO,
)
from studytrail.sources.tables import read_table, size_tasks_by_tables
from studytrail.storage.warehouse import Warehouse
from studytrail.streaming.csv_ingest import open_csv_ingest
from studytrail.streaming.replay import replay
from studytrail.streaming.tables import open_live_table
from studytrail.students.jobs import roster_upsert
from studytrail.students.roster import CURRENT_ROSTER


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest exported video CSV files into bronze in two batches, each file exactly once."""
    live_table = open_csv_ingest(Warehouse(spark, output), VIDEO)
    files_df = read_table(spark, data_dir, LANDING_FILES)
    landing_dir = f"{live_table.path}/inbox"
    is_first_batch = xxhash64("path") < 0
    for batch_filter in (is_first_batch, ~is_first_batch):
        unpack_files(files_df.where(batch_filter), landing_dir)
        live_table.catch_up(landing_dir)
    return live_table.read().select("path", *EXPORT_SCHEMAS[VIDEO].names)


def stream_dedupe_assessments(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate assessment events as they arrive."""
    return _replay("assessment_events", spark, data_dir, output, ASSESSMENTS)


def stream_message_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update message counts, flags and timestamps per student-activity pair as messages arrive."""
    return _replay("message_signals", spark, data_dir, output, MESSAGES)


def stream_hourly_traffic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count rows and distinct students per log and hour for real-time service monitoring."""
    return _replay("hourly_traffic", spark, data_dir, output, *LOGS)


@size_tasks_by_tables(MESSAGES, VIDEO)
def stream_video_attribution(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Assign video player events to attribution windows as both prompts and events arrive."""
    return _replay("video_events", spark, data_dir, output, MESSAGES, VIDEO)


@size_tasks_by_tables(VIDEO)
def stream_viewing_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Track each student's playback position in each video and their session count."""
    return _replay("viewing_progress", spark, data_dir, output, VIDEO)


@size_tasks_by_tables(*LOGS)
def stream_activity_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the engagement mart and the funnel as logs arrive, and return the funnel."""
    return _replay("activity_funnel", spark, data_dir, output, *LOGS)


@size_tasks_by_tables(*LOGS)
def stream_nudge_list(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Raise an alert when a student is inactive for 48 hours after a first prompt."""
    return _replay("nudges", spark, data_dir, output, *LOGS)


@size_tasks_by_tables(*LOGS)
def publish_sql_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the appended, merged and live tables, and profile each through the catalog."""
    warehouse = Warehouse(spark, output)
    jobs = bronze_incremental_append, engagement_incremental_merge, roster_upsert
    run_concurrently(spark, lambda job: job(spark, data_dir, warehouse.location), jobs)
    stream_message_signals(spark, data_dir, warehouse.location)
    table_refs = {
        **{bronze_name(log): ("bronze", get_append_table_name(log)) for log in LOGS},
        MERGED_ENGAGEMENT: ("gold", MERGED_ENGAGEMENT),
        CURRENT_ROSTER: ("roster", CURRENT_ROSTER),
        "live_message_signals": ("live", "message_signals"),
    }
    sql_names = {name: warehouse.relation(*ref) for name, ref in table_refs.items()}

    def profile_table(name: str, df: DataFrame) -> DataFrame:
        profile_df = profile_columns(name, df)
        sql_name = lit(sql_names[name]).alias("sql_name")
        return profile_df.select("column_name", sql_name, *profile_df.columns[1:])

    tables = {name: spark.table(sql_names[name]) for name in table_refs}
    return materialize(run_check_on_tables(profile_table, tables))


def _replay(
    table_name: str,
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    *log_names: str,
) -> DataFrame:
    live_table = open_live_table(Warehouse(spark, output), table_name)
    return replay(
        live_table, {name: read_table(spark, data_dir, name) for name in log_names}
    )
