"""Assessment reports: scores, attempts, retake gains, marking backlog and video correlation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    stddev_pop,
    try_divide,
    var_pop,
    when,
)

from studytrail.functions.columns import all_not_null
from studytrail.functions.times import seconds_between, whole_days_between
from studytrail.models.assessments import (
    MART_ASSESSMENT_TYPES,
    latest_percentages,
    score_percentage,
    state_by_type,
)
from studytrail.models.attribution import attributed_assessments
from studytrail.models.signals import video_rollup
from studytrail.operators.neighbours import with_neighbour
from studytrail.operators.ranking import exact_summary_stats
from studytrail.operators.skew import Slicing, auto_slicing
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs


def distribution(assessment_events: DataFrame) -> DataFrame:
    """Compute mean and exact quartiles of each activity's latest quiz and project percentages."""
    keys = ["activity_id", "assessment_type"]
    quartiles = {"p25_percent": 0.25, "median_percent": 0.5, "p75_percent": 0.75}
    scores = latest_percentages(assessment_events, *MART_ASSESSMENT_TYPES)
    return exact_summary_stats(scores, keys, "percent", quartiles).select(
        *keys,
        col("value_count").alias("valid_scores"),
        col("null_count").alias("invalid_scores"),
        col("mean").alias("mean_percent"),
        *quartiles,
    )


def attempt_stats(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute attempt counts, completion rate and duration quantiles for each quiz and project.

    The funnel only counts completed attempts. Here every start event counts as an attempt, which
    is finished if a completion occurs before the next start.
    """
    keys = ["activity_id", "assessment_type"]
    quantiles = {"p10_seconds": 0.1, "median_seconds": 0.5}
    attempt_count = col("value_count") + col("null_count")
    durations = _attempt_durations(logs.messages, logs.assessments, rules)
    return exact_summary_stats(durations, keys, "seconds", quantiles).select(
        *keys,
        attempt_count.alias("attempts"),
        col("null_count").alias("unfinished_attempts"),
        (col("value_count") / attempt_count).alias("completion_rate"),
        *quantiles,
    )


@auto_slicing
def _attempt_durations(
    messages: DataFrame, assessments: DataFrame, rules: Rules, *, slicing: Slicing
) -> DataFrame:
    """Return each start event with the ``seconds`` until completion, null if unfinished."""
    event_type = col("event_type")
    assessment_type = col("assessment_type")
    events = assessments.where(
        event_type.isin("started", "completed")
        & assessment_type.isin(*MART_ASSESSMENT_TYPES)
    )
    with_completed_ts = with_neighbour(
        attributed_assessments(messages, events, rules, slicing=slicing).where(
            all_not_null("activity_id")
        ),
        keys=[*STUDENT_ACTIVITY_KEY, "assessment_type"],
        time="event_ts",
        ties=["event_type = 'completed'"],
        value="if(event_type = 'completed', event_ts, NULL)",
        alias="completed_ts",
        slicing=slicing,
    )
    duration_seconds = seconds_between(col("event_ts"), col("completed_ts"))
    return with_completed_ts.where(event_type == "started").withColumn(
        "seconds", duration_seconds
    )


def retake_gains(assessment_events: DataFrame) -> DataFrame:
    """Summarize the percentage-point gains of rescored students for each quiz and project.

    The gain is a student's last valid score minus their first; invalid scores are ignored.
    """
    keys = ["activity_id", "assessment_type"]
    is_scored = (col("event_type") == "scored") & col("assessment_type").isin(
        *MART_ASSESSMENT_TYPES
    )
    gain = max_by("percent", "event_ts") - min_by("percent", "event_ts")
    return (
        assessment_events.select("*", score_percentage())
        .where(is_scored & all_not_null("activity_id", "percent"))
        .groupBy("student_id", *keys)
        .agg(when(count("*") > 1, gain).alias("gain"))
        .groupBy(keys)
        .agg(
            count("*").alias("students_scored"),
            count("gain").alias("students_rescored"),
            count_if(col("gain") > 0).alias("students_improved"),
            avg("gain").alias("mean_gain"),
        )
    )


def marking_backlog(
    assessment_events: DataFrame, now: Column, due_days: int = 3
) -> DataFrame:
    """Return quizzes and projects submitted at least ``due_days`` days ago and not scored since."""
    completed_ts = col("completed_ts")
    scored_ts = col("latest_scored_ts")
    is_unscored = scored_ts.isNull() | (scored_ts < completed_ts)
    return (
        state_by_type(
            assessment_events.where(col("assessment_type").isin(*MART_ASSESSMENT_TYPES))
        )
        .withColumn("days_waiting", whole_days_between(completed_ts, now))
        .where(
            all_not_null(*STUDENT_ACTIVITY_KEY)
            & is_unscored
            & (col("days_waiting") >= due_days)
        )
        .withColumn("is_retake", scored_ts.isNotNull())
        .select(
            *STUDENT_ACTIVITY_KEY,
            "assessment_type",
            completed_ts,
            "days_waiting",
            "is_retake",
        )
    )


def watch_correlation(
    logs: Logs, min_pairs: int = 5, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute each activity's correlation and regression slope of quiz score on video progress."""
    clamped_progress = least(greatest("video_max_progress", lit(0.0)), lit(100.0))
    x, y = col("watched"), col("percent")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    covariance = when(both_vary, covar_pop(x, y))
    return (
        _quiz_scores_with_viewing(logs, rules)
        .withColumn("watched", clamped_progress)
        .groupBy("activity_id")
        .agg(
            count("*").alias("pairs"),
            avg(x).alias("mean_progress"),
            avg(y).alias("mean_percent"),
            try_divide(covariance, stddev_pop(x) * stddev_pop(y)).alias("correlation"),
            try_divide(covariance, var_pop(x)).alias("slope"),
        )
        .where(col("pairs") >= min_pairs)
    )


@auto_slicing
def _quiz_scores_with_viewing(
    logs: Logs, rules: Rules, *, slicing: Slicing
) -> DataFrame:
    assessments = attributed_assessments(
        logs.messages, logs.assessments, rules, slicing=slicing
    )
    scores = latest_percentages(assessments, "quiz").where(all_not_null("percent"))
    viewing = video_rollup(logs.messages, logs.video, rules, slicing=slicing)
    return scores.join(viewing, STUDENT_ACTIVITY_KEY, "left")
