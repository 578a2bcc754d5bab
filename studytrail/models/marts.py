"""Gold marts: engagement per student-activity pair, funnel per activity and totals per student."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    try_divide,
    when,
)

from studytrail.functions.columns import all_of, flag, all_not_null
from studytrail.functions.times import time_literal
from studytrail.models.signals import STEPS, pair_signals, prompted_signals
from studytrail.operators.joins import null_safe_join
from studytrail.operators.skew import Slicing, auto_slicing
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs

# Maps each funnel conversion rate to its (numerator, denominator) columns.
_CONVERSION_RATES = {
    "cr_reached_to_video": ("students_watched_video", "students_reached"),
    "cr_video_to_quiz_attempt": ("students_quiz_attempted", "students_watched_video"),
    "cr_quiz_attempt_to_complete": (
        "students_quiz_completed",
        "students_quiz_attempted",
    ),
    "cr_quiz_complete_to_project": (
        "students_project_submitted",
        "students_quiz_completed",
    ),
}


def engagement_from_signals(
    signals: DataFrame, rules: Rules, *extra_cols: Column | str
) -> DataFrame:
    """Project pair signals to the engagement mart schema, appending any ``extra_cols``.

    Pairs with a null ID are retained, with flags set to 0 and other metrics set to null.
    """
    has_valid_key = all_not_null(*STUDENT_ACTIVITY_KEY)
    latest_ts = greatest("last_message_ts", *(f"{step}_ts" for step in STEPS))
    return signals.select(
        *STUDENT_ACTIVITY_KEY,
        flag(has_valid_key & col("was_reached")).alias("is_reached"),
        when(has_valid_key, col("first_outbound_ts")).alias("first_outbound_ts"),
        flag(has_valid_key & col("has_replied")).alias("has_any_inbound"),
        when(has_valid_key, col("video_max_progress")).alias("video_max_progress"),
        flag(all_not_null(*STUDENT_ACTIVITY_KEY, "video_completed_ts")).alias(
            "has_video_completed"
        ),
        flag(all_not_null(*STUDENT_ACTIVITY_KEY, "quiz_completed_ts")).alias(
            "quiz_is_completed"
        ),
        flag(all_not_null(*STUDENT_ACTIVITY_KEY, "project_completed_ts")).alias(
            "project_is_completed"
        ),
        when(
            has_valid_key & (latest_ts > time_literal(rules.unset_clock)), latest_ts
        ).alias("activity_last_engagement_ts"),
        *extra_cols,
    )


def engagement_from_silver(
    spine: DataFrame,
    messages: DataFrame,
    video: DataFrame,
    assessments: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Build the engagement mart by left joining the spine to the three silver signal tables."""
    joined = (
        spine.join(messages, STUDENT_ACTIVITY_KEY, "left")
        .join(video, STUDENT_ACTIVITY_KEY, "left")
        .join(assessments, STUDENT_ACTIVITY_KEY, "left")
    )
    latest_ts = greatest("last_message_ts", *(f"{step}_ts" for step in STEPS))

    def coalesce_to_zero(name: str) -> Column:
        return coalesce(name, lit(0)).alias(name)

    return joined.select(
        *STUDENT_ACTIVITY_KEY,
        coalesce_to_zero("is_reached"),
        "first_outbound_ts",
        coalesce_to_zero("has_any_inbound"),
        "video_max_progress",
        *map(
            coalesce_to_zero,
            ("has_video_completed", "quiz_is_completed", "project_is_completed"),
        ),
        when(latest_ts > time_literal(rules.unset_clock), latest_ts).alias(
            "activity_last_engagement_ts"
        ),
    )


@auto_slicing
def activity_engagement(
    logs: Logs, rules: Rules = DEFAULT_RULES, *, slicing: Slicing
) -> DataFrame:
    """Return one row per pair in the logs, with message, video, quiz and project signals."""
    return engagement_from_signals(pair_signals(logs, rules, slicing=slicing), rules)


@auto_slicing
def prompted_engagement(
    logs: Logs, rules: Rules = DEFAULT_RULES, *, slicing: Slicing
) -> DataFrame:
    """Return engagement rows and window bounds for pairs with non-null IDs and a window start."""
    prompted = prompted_signals(logs, rules, slicing=slicing)
    window_start = col("first_prompt_ts").alias("window_start_ts")
    return engagement_from_signals(prompted, rules, window_start, "window_end_ts")


def outcome_conditions(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Return the engagement predicates used by funnels and totals, keyed by outcome."""
    progress = col("video_max_progress")
    return {
        "reached": col("is_reached") == 1,
        "replied": col("has_any_inbound") == 1,
        "watched": progress > rules.watched_above,
        "watched_through": progress >= rules.watched_through,
        "quiz_completed": col("quiz_is_completed") == 1,
        "project_submitted": col("project_is_completed") == 1,
    }


def funnel_counts(
    engagement: DataFrame, rules: Rules = DEFAULT_RULES, weight: Column | int = 1
) -> DataFrame:
    """Count students at each funnel step per activity. Steps are counted independently.

    The mart only records completed quizzes, so the attempted and completed counts are equal.
    A ``weight`` of -1 retracts a previously counted row.
    """
    conditions = outcome_conditions(rules)

    def count_students(step: str) -> Column:
        return F.sum(flag(conditions[step]) * weight)

    return engagement.groupBy("activity_id").agg(
        count_students("reached").alias("students_reached"),
        count_students("watched").alias("students_watched_video"),
        count_students("quiz_completed").alias("students_quiz_attempted"),
        count_students("quiz_completed").alias("students_quiz_completed"),
        count_students("project_submitted").alias("students_project_submitted"),
    )


def with_conversion_rates(counts: DataFrame) -> DataFrame:
    """Add conversion rates between funnel steps. A rate is null when its denominator is zero."""
    return counts.withColumns(
        {
            rate: try_divide(*count_cols)
            for rate, count_cols in _CONVERSION_RATES.items()
        }
    )


def activity_funnel(engagement: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Build the reach, video, quiz and project funnel for each activity."""
    return with_conversion_rates(funnel_counts(engagement, rules))


def compare_funnels(
    old: DataFrame, new: DataFrame, count_aliases: dict[str, str]
) -> DataFrame:
    """Return activities whose counts differ between two funnels covering the same activities.

    ``count_aliases`` maps each compared column to a name, output as ``old_NAME`` and ``new_NAME``.
    """
    comparison_cols = (
        funnel[count_col].alias(f"{version}_{alias}")
        for count_col, alias in count_aliases.items()
        for version, funnel in (("old", old), ("new", new))
    )
    counts_match = all_of(
        old[count_col] == new[count_col] for count_col in count_aliases
    )
    return (
        old.join(new, "activity_id")
        .where(~counts_match)
        .select("activity_id", *comparison_cols)
    )


def student_totals(engagement: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count videos watched through, quizzes completed and projects submitted per student."""
    conditions = outcome_conditions(rules)
    return engagement.groupBy("student_id").agg(
        count_if(conditions["watched_through"]).alias("activities_video_80_plus"),
        count_if(conditions["quiz_completed"]).alias("activities_quiz_completed"),
        count_if(conditions["project_submitted"]).alias("activities_project_submitted"),
    )


def cumulative_engagement(
    roster: DataFrame, engagement: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return totals per roster row in the reporting grade, null for students not in the logs."""
    grade_students = roster.where(col("grade") == rules.report_grade).select(
        "student_id"
    )
    totals = student_totals(engagement, rules).where(all_not_null("student_id"))
    return null_safe_join(grade_students, totals, ["student_id"], "left")
