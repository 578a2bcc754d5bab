"""Jobs that compute a single silver, gold or intermediate model from a data directory.

Silver jobs publish a view and gold jobs overwrite a table, both under ``output``.
A "pair" is a (student_id, activity_id) key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from studytrail.models import assessments, attribution, marts, signals, viewing
from studytrail.plans import layers
from studytrail.plans.build import publish_live_view
from studytrail.sources.schemas import ASSESSMENTS, MESSAGES, VIDEO
from studytrail.sources.tables import read_logs, read_roster, read_table, read_tables
from studytrail.storage.warehouse import Warehouse


def first_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first prompt timestamp for each student and activity."""
    return attribution.first_prompts(read_table(spark, data_dir, MESSAGES))


def silver_activity_windows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish attribution windows from each pair's first prompt to the student's next activity."""
    return publish_live_view(Warehouse(spark, output), data_dir, layers.WINDOWS)


def silver_video_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish deduplicated video events, attributed to activities by time window."""
    return publish_live_view(Warehouse(spark, output), data_dir, layers.VIDEO_EVENTS)


def silver_assessment_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish deduplicated quiz and project events, attributed to activities by time window."""
    return publish_live_view(
        Warehouse(spark, output), data_dir, layers.ASSESSMENT_EVENTS
    )


def silver_activity_spine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the distinct student-activity pairs across all logs."""
    return publish_live_view(Warehouse(spark, output), data_dir, layers.SPINE)


def silver_activity_message_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish message counts, reach and reply flags, and first and last timestamps per pair."""
    return publish_live_view(Warehouse(spark, output), data_dir, layers.MESSAGE_SIGNALS)


def silver_activity_video_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish video start, completion, maximum progress and session metrics per pair."""
    return publish_live_view(Warehouse(spark, output), data_dir, layers.VIDEO_SIGNALS)


def silver_activity_assessment_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish start, completion and latest score per pair, pivoted by quiz and project."""
    return publish_live_view(
        Warehouse(spark, output), data_dir, layers.ASSESSMENT_SIGNALS
    )


def gold_activity_engagement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per pair with all signals and the last engagement timestamp."""
    df = _load_engagement(spark, data_dir)
    return Warehouse(spark, output).replace_table("gold", layers.ENGAGEMENT, df)


def gold_activity_funnel(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write funnel counts and conversion rates for each activity."""
    df = marts.activity_funnel(_load_engagement(spark, data_dir))
    return Warehouse(spark, output).replace_table("gold", layers.FUNNEL, df)


def gold_cumulative_engagement(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write video, quiz and project totals for each grade 7 student on the roster."""
    df = marts.cumulative_engagement(
        read_roster(spark, data_dir), _load_engagement(spark, data_dir)
    )
    return Warehouse(spark, output).replace_table("gold", layers.CUMULATIVE, df)


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count students at each funnel step. Unlike rates, counts are additive across activities."""
    return marts.funnel_counts(_load_engagement(spark, data_dir))


def student_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count watched videos, completed quizzes and submitted projects per student in the logs."""
    return marts.student_totals(_load_engagement(spark, data_dir))


def video_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return video start, completion and maximum progress per pair, without sessionization."""
    return signals.video_rollup(*read_tables(spark, data_dir, MESSAGES, VIDEO))


def video_progress_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each pair's video events, starting a new session when progress decreases."""
    return _run_viewing_model(viewing.progress_sessions, spark, data_dir)


def video_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event count, maximum progress and time range of each viewing session."""
    return _run_viewing_model(viewing.session_stats, spark, data_dir)


def video_session_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count attributed video events and viewing sessions per pair."""
    return _run_viewing_model(viewing.session_counts, spark, data_dir)


def video_best_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pair's best viewing session, ranked by event count, then maximum progress."""
    return _run_viewing_model(viewing.best_sessions, spark, data_dir)


def assessment_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state per pair and assessment type, including types the marts ignore."""
    return assessments.state_by_type(_load_attributed_assessments(spark, data_dir))


def assessment_latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score per pair and assessment type."""
    return assessments.latest_scores(_load_attributed_assessments(spark, data_dir))


def _load_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.activity_engagement(read_logs(spark, data_dir))


def _run_viewing_model(
    model: Callable[..., DataFrame], spark: SparkSession, data_dir: str
) -> DataFrame:
    return viewing.build_from_logs(
        model, *read_tables(spark, data_dir, MESSAGES, VIDEO)
    )


def _load_attributed_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    return attribution.attributed_assessments(
        *read_tables(spark, data_dir, MESSAGES, ASSESSMENTS)
    )
