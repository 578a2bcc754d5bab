"""Jobs that each compute one report from the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studytrail.functions.times import parse_timestamp, time_literal
from studytrail.models import viewing
from studytrail.models.attribution import attributed_assessments
from studytrail.models.marts import activity_engagement, prompted_engagement
from studytrail.models.signals import video_rollup
from studytrail.reports import attribution, funnels, messages, scores, video
from studytrail.sources.schemas import (
    ASSESSMENTS,
    MESSAGES,
    ROSTER,
    ROSTER_UPDATES,
    VIDEO,
)
from studytrail.sources.tables import (
    latest_load,
    read_logs,
    read_roster,
    read_table,
    read_tables,
)


def attribution_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attribution outcomes for all events: kept, reassigned, or dropped with a reason."""
    return attribution.event_outcomes(read_logs(spark, data_dir))


def attribution_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report reassigned events by source and target activity."""
    return attribution.event_moves(read_logs(spark, data_dir))


def attribution_horizon_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how attributed events and completions change with the window horizon."""
    return attribution.horizon_sweep(read_logs(spark, data_dir))


def reached_without_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who were contacted about an activity but have no valid window for it."""
    return attribution.reached_without_window(read_logs(spark, data_dir))


def funnel_by_roster_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the funnel down by city, school, grade and gender, with a grand total."""
    engagement = activity_engagement(read_logs(spark, data_dir))
    return funnels.by_roster_levels(engagement, read_roster(spark, data_dir))


def funnel_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each activity's topic from its prompts and aggregate the funnel by topic."""
    logs = read_logs(spark, data_dir)
    return funnels.by_topic(
        activity_engagement(logs), messages.activity_topics(logs.messages)
    )


def funnel_by_send_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engagement by the weekday and hour of an activity's first prompt."""
    return funnels.by_send_time(prompted_engagement(read_logs(spark, data_dir)))


def funnel_by_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare engagement by how many days students had before the next activity was sent."""
    return funnels.by_pacing(prompted_engagement(read_logs(spark, data_dir)))


def funnel_by_school_at_prompt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute engagement to the student's school and grade as of the prompt time."""
    roster, updates = read_tables(spark, data_dir, ROSTER, ROSTER_UPDATES)
    return funnels.by_school_at_prompt(read_logs(spark, data_dir), roster, updates)


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students who went from prompt to video, quiz and project in that order."""
    return funnels.sequential_funnel(read_logs(spark, data_dir))


def funnel_step_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long students take from the first prompt to each step."""
    return funnels.step_delays(read_logs(spark, data_dir))


def video_dropoff_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each video's viewers who reach each 10% progress milestone."""
    return video.dropoff_curve(
        video_rollup(*read_tables(spark, data_dir, MESSAGES, VIDEO))
    )


def video_rewind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the video segments that students rewind to, which may indicate difficult content."""
    logs = read_tables(spark, data_dir, MESSAGES, VIDEO)
    return video.rewind_spots(viewing.build_from_logs(viewing.progress_sessions, *logs))


def video_watched_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each video a student played, excluding skipped segments."""
    logs = read_tables(spark, data_dir, MESSAGES, VIDEO)
    return video.watched_coverage(
        viewing.build_from_logs(viewing.progress_sessions, *logs)
    )


def prompt_payload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each activity's prompts with a missing, malformed or off-topic payload."""
    return messages.activity_topics(read_table(spark, data_dir, MESSAGES))


def message_reply_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the student reply rate and reply delay for each activity's messages."""
    return messages.reply_delays(read_table(spark, data_dir, MESSAGES))


def unanswered_help_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List help requests with no text reply within a day, for staff to follow up."""
    return messages.unanswered_help_requests(read_table(spark, data_dir, MESSAGES))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of each activity's latest quiz and project scores."""
    logs = read_tables(spark, data_dir, MESSAGES, ASSESSMENTS)
    return scores.distribution(attributed_assessments(*logs))


def assessment_attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report abandoned attempts and completion times for each quiz and project."""
    return scores.attempt_stats(read_logs(spark, data_dir))


def retake_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score gains when a quiz or project is retaken or rescored."""
    logs = read_tables(spark, data_dir, MESSAGES, ASSESSMENTS)
    return scores.retake_gains(attributed_assessments(*logs))


def marking_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List submissions that are still unscored after three or more days, for teachers.

    Scores often arrive after the next activity starts, so events keep their original activity id.
    """
    assessments = read_table(spark, data_dir, ASSESSMENTS)
    events = assessments.withColumn("event_ts", parse_timestamp("event_ts"))
    return scores.marking_backlog(events, now=time_literal(latest_load(assessments)))


def watch_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the correlation between video progress and quiz score for each activity."""
    return scores.watch_correlation(read_logs(spark, data_dir))
