"""Jobs that train models on the tables in a data directory.

Jobs evaluated on held-out examples write their metrics to ``learning.NAME_quality``.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from studytrail.learning import (
    ability,
    dropout,
    help_messages,
    paths,
    quiz_completion,
    reminders,
    segments,
)
from studytrail.learning.classifier import EvaluationResult
from studytrail.models.attribution import attributed_assessments
from studytrail.models.marts import activity_engagement
from studytrail.sources.schemas import ASSESSMENTS, LOGS, MESSAGES
from studytrail.sources.tables import (
    read_logs,
    read_roster,
    read_table,
    read_tables,
    size_tasks_by_tables,
)
from studytrail.storage.warehouse import Warehouse

_log = logging.getLogger(__name__)


@size_tasks_by_tables(*LOGS)
def activity_follow_on_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each activity by the expected subsequent engagement along student paths."""
    return paths.compute_follow_on_values(
        paths.build_student_paths(read_logs(spark, data_dir))
    )


def ability_and_difficulty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate student ability from quiz difficulty, so that scores can be compared."""
    logs = read_tables(spark, data_dir, MESSAGES, ASSESSMENTS)
    return ability.estimate_ability_and_difficulty(attributed_assessments(*logs))


def predict_quiz_completion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict, when an activity is first sent, whether the student will complete its quiz."""
    result = quiz_completion.predict_quiz_completion(read_logs(spark, data_dir))
    return _report_metrics(Warehouse(spark, output), "quiz_completion", result)


@size_tasks_by_tables(*LOGS)
def predict_dropout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict which recently active students will be inactive for the next four weeks."""
    result = dropout.predict_dropout(read_logs(spark, data_dir))
    return _report_metrics(Warehouse(spark, output), "dropout", result)


@size_tasks_by_tables(*LOGS)
def dropout_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a watchlist for schools with each active student's four-week dropout probability."""
    return dropout.build_dropout_watchlist(
        read_logs(spark, data_dir), read_roster(spark, data_dir)
    )


def student_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into five segments by their reply, watch, quiz and submission rates."""
    engagement_df = activity_engagement(read_logs(spark, data_dir))
    return segments.segment_students(segments.compute_response_rates(engagement_df))


@size_tasks_by_tables(*LOGS)
def recommend_activities(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recommend five next activities per student and evaluate against the held-out activity."""
    result = paths.recommend_with_hold_out(
        paths.build_student_paths(read_logs(spark, data_dir))
    )
    return _report_metrics(Warehouse(spark, output), "recommendations", result)


def detect_help_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify messages by their content to detect help requests sent as plain text."""
    result = help_messages.detect_help(read_table(spark, data_dir, MESSAGES))
    return _report_metrics(Warehouse(spark, output), "help_detection", result)


def help_message_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring help message themes and the ten most affected activities for each."""
    return help_messages.extract_help_themes(read_table(spark, data_dir, MESSAGES))


def reminder_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the uplift in watch and quiz completion rates from reminders, by student group."""
    pairs_df = reminders.find_unresponsive_pairs(
        read_logs(spark, data_dir), read_roster(spark, data_dir)
    )
    return reminders.estimate_reminder_uplift(pairs_df)


def _report_metrics(
    warehouse: Warehouse, name: str, result: EvaluationResult
) -> DataFrame:
    _log.info("quality of %s: %s", name, result.quality)
    metric_columns = (
        lit(value).cast("double").alias(key) for key, value in result.quality.items()
    )
    metrics_df = warehouse.spark.range(1, numPartitions=1).select(*metric_columns)
    warehouse.replace_table("learning", f"{name}_quality", metrics_df)
    return result.rows
