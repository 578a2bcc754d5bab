"""Outreach reports for schools: lapsed students, leaderboards and student progress."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    expr,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    when,
)

from studytrail.functions.columns import all_not_null
from studytrail.functions.times import days, time_literal
from studytrail.models.attribution import first_prompts
from studytrail.operators.joins import null_safe_join
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.session import checkpoint
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs
from studytrail.storage.warehouse import Warehouse
from studytrail.students.roster import deduplicate_roster
from studytrail.students.timeline import extract_action_rows

_REPORT_FIELDS = (
    "activity_id",
    "video_max_progress",
    "quiz_is_completed",
    "project_is_completed",
)


def find_lapsed_students(
    logs: Logs, roster: DataFrame, inactive_days: int = 14, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Find roster students inactive for over ``inactive_days`` days despite new activity prompts."""
    as_of_ts = time_literal(logs.latest_load())
    last_actions = (
        extract_action_rows(logs)
        .groupBy("student_id")
        .agg(F.max("action_ts").alias("last_action_ts"))
    )
    never_active = col("last_action_ts").isNull()
    last_action_ts = col("last_action_ts")
    inactive_students = (
        deduplicate_roster(roster)
        .join(last_actions, "student_id", "left")
        .where(never_active | (last_action_ts < as_of_ts - days(inactive_days)))
    )
    prompt_ts = col("first_prompt_ts")
    prompts = first_prompts(logs.messages, rules).where(
        all_not_null(*STUDENT_ACTIVITY_KEY) & (prompt_ts <= as_of_ts)
    )
    return (
        null_safe_join(prompts, inactive_students, ["student_id"])
        .where(never_active | (prompt_ts > last_action_ts))
        .groupBy("student_id", "school_id", "parent_phone", "last_action_ts")
        .agg(count("*").alias("activities_missed"))
    )


def build_leaderboard(
    totals: DataFrame, roster: DataFrame, max_rank: int = 3
) -> DataFrame:
    """Rank the most engaged students in each school and grade, with ties sharing a rank.

    Ranks are derived from the student count per score, which avoids sorting all the students in a
    large school.
    """
    group_columns = ["school_id", "grade"]
    points = expr(
        "activities_video_80_plus + activities_quiz_completed + activities_project_submitted"
    )
    scores = checkpoint(
        deduplicate_roster(roster)
        .where(all_not_null(*group_columns))
        .join(totals.where(points > 0), "student_id")
        .select("student_id", *group_columns, points.alias("points"))
    )
    rank_window = Window.partitionBy(group_columns).orderBy(desc("points"))
    rank = F.sum("count").over(rank_window) - col("count") + 1
    top_scores = (
        scores.groupBy(*group_columns, "points")
        .count()
        .select(*group_columns, "points", rank.alias("place"))
        .where(col("place") <= max_rank)
        .withColumn("place", col("place").cast("int"))
    )
    return null_safe_join(scores, top_scores, [*group_columns, "points"])


def build_progress_reports(engagement: DataFrame, roster: DataFrame) -> DataFrame:
    """Build a nested report per roster student, with one entry per activity in the order sent.

    Parent phone numbers are excluded because the reports are shared with teachers.
    """
    sent_ts = col("first_outbound_ts")
    sortable_entry = struct(
        sent_ts.isNull(), sent_ts, struct(*_REPORT_FIELDS).alias("entry")
    )
    activities_by_student = (
        engagement.where(all_not_null(*STUDENT_ACTIVITY_KEY))
        .groupBy("student_id")
        .agg(sort_array(collect_list(sortable_entry))["entry"].alias("activities"))
    )
    activities = coalesce("activities", array())
    return (
        deduplicate_roster(roster)
        .join(activities_by_student, "student_id", "left")
        .select(
            "student_id",
            "school_id",
            "grade",
            size(activities).cast("bigint").alias("activity_count"),
            activities.alias("activities"),
        )
    )


def export_reports(warehouse: Warehouse, reports: DataFrame) -> DataFrame:
    """Overwrite the ``student_reports`` export and read it back.

    The export is written as JSON Lines, partitioned by school.
    """
    partitioned = reports.withColumn("school", _school_partition_value()).hint(
        "rebalance", "school"
    )
    return warehouse.export("student_reports", partitioned, "json", ["school"]).drop(
        "school"
    )


def _school_partition_value() -> Column:
    """Return the school ID if it is path-safe, otherwise its hash. Records keep the original ID."""
    school_id = col("school_id")
    is_path_safe = school_id.rlike(r"^[A-Za-z0-9-]{1,100}\z")
    digest = concat(lit("id_"), sha2(school_id, 256))
    return coalesce(when(is_path_safe, school_id), digest, lit("no_school"))
