"""Student and roster jobs that read their source tables from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, percentile_approx

from studytrail.models.marts import (
    activity_engagement,
    prompted_engagement,
    student_totals,
)
from studytrail.sources.tables import read_logs, read_roster, read_roster_updates
from studytrail.storage.warehouse import Warehouse
from studytrail.students import outreach, roster, timeline, trends


def student_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the logs into a single timeline of student actions."""
    return timeline.student_actions(read_logs(spark, data_dir))


def study_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each student's actions, splitting on gaps of more than 30 minutes."""
    return timeline.sessionize_actions(student_actions(spark, data_dir))


def peak_study_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent students per day for staffing and capacity planning."""
    return timeline.compute_peak_concurrency(study_sessions(spark, data_dir))


def active_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily active, trailing 7- and 28-day active, and new students."""
    return timeline.count_active_students(
        timeline.extract_action_rows(read_logs(spark, data_dir))
    )


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly cohort that is active in each subsequent week."""
    return timeline.compute_cohort_retention(
        timeline.extract_action_rows(read_logs(spark, data_dir))
    )


def engagement_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each student's longest and current streak of consecutive active weeks."""
    return timeline.compute_streaks(
        timeline.extract_action_rows(read_logs(spark, data_dir))
    )


def student_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of students still participating after each week, by grade."""
    actions = timeline.extract_action_rows(read_logs(spark, data_dir))
    return trends.estimate_survival(actions, read_roster(spark, data_dir))


def school_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each school's weekly watch rate and flag sudden drops for follow-up."""
    engagement = prompted_engagement(read_logs(spark, data_dir))
    return trends.compute_school_weekly_trend(engagement, read_roster(spark, data_dir))


def lapsed_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students inactive for two weeks despite being sent activities, for school outreach."""
    return outreach.find_lapsed_students(
        read_logs(spark, data_dir), read_roster(spark, data_dir)
    )


def school_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the three most engaged students in each school and grade."""
    totals = student_totals(prompted_engagement(read_logs(spark, data_dir)))
    return outreach.build_leaderboard(totals, read_roster(spark, data_dir))


def student_report_export(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export student progress reports as JSON partitioned by school, and read them back."""
    engagement = activity_engagement(read_logs(spark, data_dir))
    reports = outreach.build_progress_reports(engagement, read_roster(spark, data_dir))
    return outreach.export_reports(Warehouse(spark, output), reports)


def roster_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store the base roster, merge the updates in two batches and return the result."""
    current_roster = roster.open_current_roster(Warehouse(spark, output))
    current_roster.reset(read_roster(spark, data_dir))
    updates = read_roster_updates(spark, data_dir)
    median_update_id = updates.agg(percentile_approx("update_id", 0.5)).first()[0]
    is_first_batch = col("update_id") <= median_update_id
    for batch in (updates.where(is_first_batch), updates.where(~is_first_batch)):
        current_roster.merge(batch)
    return current_roster.read()


def roster_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write every version of each student's roster row with its validity period (SCD Type 2)."""
    versions = roster.build_history(
        read_roster(spark, data_dir), read_roster_updates(spark, data_dir)
    )
    return Warehouse(spark, output).replace_table("history", "roster", versions)


def household_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group students into households by shared current or past parent phone numbers."""
    return roster.cluster_households(
        read_roster(spark, data_dir), read_roster_updates(spark, data_dir)
    )


def stratified_student_sample(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Draw a reproducible, weighted 10% sample of students, stratified by school and grade."""
    return roster.stratified_sample(read_roster(spark, data_dir), seed)
