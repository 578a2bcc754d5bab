"""Engagement funnel breakdowns by roster attribute, topic, timing and step order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    hour,
    inline,
    least,
    lit,
    struct,
    try_divide,
    weekday,
    when,
)

from studytrail.functions.columns import all_not_null
from studytrail.functions.times import (
    max_time_bound,
    min_time_bound,
    seconds_between,
    whole_days_between,
)
from studytrail.models.attribution import activity_windows, attribute_events
from studytrail.models.marts import outcome_conditions, prompted_engagement
from studytrail.models.signals import STEPS, is_step, learning_steps
from studytrail.operators.intervals import join_intervals
from studytrail.operators.neighbours import with_aggregates
from studytrail.operators.ranking import exact_summary_stats
from studytrail.operators.skew import Slicing, collapse_duplicates, auto_slicing
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs
from studytrail.students.roster import deduplicate_roster, build_validity_periods

_ROSTER_LEVELS = ("city", "school_id", "grade", "gender")
_FUNNEL_STEPS = ("reached", "watched", "quiz_completed", "project_submitted")
_MILESTONES = (
    "video_started",
    "video_completed",
    "quiz_completed",
    "project_completed",
)


def _outcome_counts(rules: Rules, *names: str) -> list[Column]:
    conditions = outcome_conditions(rules)
    return [count_if(conditions[name]).alias(f"pairs_{name}") for name in names]


def _funnel_aggregates() -> list[Column]:
    conversion_rate = try_divide(F.sum("pairs_watched"), F.sum("pairs_reached"))
    step_totals = [
        F.sum(f"pairs_{name}").alias(f"pairs_{name}") for name in _FUNNEL_STEPS
    ]
    return [*step_totals, conversion_rate.alias("cr_reached_to_video")]


def by_roster_levels(
    engagement: DataFrame, roster: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the funnel for each city, school, grade and gender, plus a grand total.

    Students missing from the roster are grouped under null.
    """
    levels = {**{name: col(name) for name in _ROSTER_LEVELS}, "total": lit(None)}
    groups = (
        struct(lit(level).alias("level"), value.cast("string").alias("group_value"))
        for level, value in levels.items()
    )
    return (
        engagement.where(all_not_null(*STUDENT_ACTIVITY_KEY))
        .groupBy("student_id")
        .agg(*_outcome_counts(rules, *_FUNNEL_STEPS))
        .join(deduplicate_roster(roster), "student_id", "left")
        .select("*", inline(array(*groups)))
        .groupBy("level", "group_value")
        .agg(count("*").alias("students"), *_funnel_aggregates())
    )


def by_topic(
    engagement: DataFrame, topics: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the funnel by topic. Activities with no known topic are grouped under null."""
    return (
        engagement.where(all_not_null("activity_id"))
        .groupBy("activity_id")
        .agg(*_outcome_counts(rules, *_FUNNEL_STEPS))
        .join(topics, "activity_id", "left")
        .groupBy("topic")
        .agg(count("*").alias("activities"), *_funnel_aggregates())
    )


def by_send_time(prompted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate prompted engagement by the weekday (Monday = 1) and hour of the first prompt."""
    return (
        prompted.groupBy(
            (weekday("window_start_ts") + 1).alias("send_weekday"),
            hour("window_start_ts").alias("send_hour"),
        )
        .agg(
            count("*").alias("pairs_prompted"),
            *_outcome_counts(rules, "replied", "watched", "quiz_completed"),
        )
        .withColumn("watch_rate", col("pairs_watched") / col("pairs_prompted"))
    )


def by_pacing(prompted: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Aggregate prompted engagement by window duration in whole days, capped at the horizon."""
    days_open = whole_days_between(col("window_start_ts"), col("window_end_ts")).cast(
        "int"
    )
    return (
        prompted.groupBy(least(days_open, lit(rules.horizon_days)).alias("days_open"))
        .agg(
            count("*").alias("pairs_prompted"),
            *_outcome_counts(rules, "watched", "quiz_completed", "project_submitted"),
        )
        .withColumn("watch_rate", col("pairs_watched") / col("pairs_prompted"))
    )


def by_school_at_prompt(
    logs: Logs, roster: DataFrame, updates: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate prompted engagement by the student's school and grade as of the prompt time."""
    enriched = _with_roster_at_prompt(logs, roster, updates, rules)
    return enriched.groupBy(
        all_not_null("valid_from").alias("on_roster"), "school_id", "grade"
    ).agg(
        count("*").alias("pairs_prompted"),
        *_outcome_counts(rules, "watched", "quiz_completed", "project_submitted"),
    )


@auto_slicing
def _with_roster_at_prompt(
    logs: Logs, roster: DataFrame, updates: DataFrame, rules: Rules, *, slicing: Slicing
) -> DataFrame:
    bounds = {
        "valid_from": coalesce("valid_from", min_time_bound()),
        "valid_to": coalesce("valid_to", max_time_bound()),
    }
    return join_intervals(
        prompted_engagement(logs, rules, slicing=slicing),
        build_validity_periods(roster, updates, slicing=slicing).withColumns(bounds),
        time="window_start_ts",
        start="valid_from",
        end="valid_to",
        how="left",
        slicing=slicing,
    )


def _join_milestone_events(
    logs: Logs, rules: Rules, slicing: Slicing, how: str
) -> DataFrame:
    """Join funnel milestone events to the activity windows with a non-null key and start time."""
    milestone_events = (
        learning_steps(logs).where(is_step(*_MILESTONES)).drop("progress_percent")
    )
    collapsed_events = collapse_duplicates(milestone_events, slicing)
    windows = activity_windows(logs.messages, rules, slicing=slicing)
    return attribute_events(
        collapsed_events,
        windows.where(all_not_null(*STUDENT_ACTIVITY_KEY, "window_start_ts")),
        how,
        slicing=slicing,
    )


def _step_timestamp(step: str, condition: Column | bool = True) -> Column:
    return when(is_step(step) & condition, col("event_ts"))


def sequential_funnel(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count, per activity, the students who reached each step in order without skipping any.

    The sequence is matched from both ends to avoid sorting each pair's events: it is complete if
    the first video completion after the first start is no later than the last quiz before the last
    project.
    """
    watched_ts = col("watched")
    return (
        _sequential_step_times(logs, rules)
        .groupBy("activity_id")
        .agg(
            count("*").alias("prompted"),
            count("started").alias("video_started"),
            count(watched_ts).alias("video_completed"),
            count_if(col("quiz") >= watched_ts).alias("quiz_completed"),
            count_if(col("quiz_before_project") >= watched_ts).alias(
                "project_completed"
            ),
        )
    )


@auto_slicing
def _sequential_step_times(logs: Logs, rules: Rules, *, slicing: Slicing) -> DataFrame:
    boundary_aggs = {
        "started": F.min(_step_timestamp("video_started")),
        "project": F.max(_step_timestamp("project_completed")),
    }
    event_ts, first_start_ts, last_project_ts = map(col, ("event_ts", *boundary_aggs))
    return (
        with_aggregates(
            _join_milestone_events(logs, rules, slicing, "right"),
            STUDENT_ACTIVITY_KEY,
            boundary_aggs,
            slicing=slicing,
        )
        .groupBy(STUDENT_ACTIVITY_KEY)
        .agg(
            F.min(first_start_ts).alias("started"),
            F.min(_step_timestamp("video_completed", event_ts >= first_start_ts)).alias(
                "watched"
            ),
            F.max(_step_timestamp("quiz_completed")).alias("quiz"),
            F.max(_step_timestamp("quiz_completed", event_ts <= last_project_ts)).alias(
                "quiz_before_project"
            ),
        )
    )


def step_delays(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Compute the exact median and p90 time from an activity's first prompt to each step."""
    keys = ["activity_id", "step"]
    quantiles = {"median_seconds": 0.5, "p90_seconds": 0.9}
    delay_stats = exact_summary_stats(
        _pair_step_delays(logs, rules), keys, "seconds", quantiles
    )
    return delay_stats.select(*keys, col("value_count").alias("pairs"), *quantiles)


@auto_slicing
def _pair_step_delays(logs: Logs, rules: Rules, *, slicing: Slicing) -> DataFrame:
    return (
        _join_milestone_events(logs, rules, slicing, "inner")
        .groupBy(*STUDENT_ACTIVITY_KEY, "window_start_ts")
        .agg(*(STEPS[step](_step_timestamp(step)).alias(step) for step in _MILESTONES))
        .unpivot(["activity_id", "window_start_ts"], _MILESTONES, "step", "step_ts")
        .where(all_not_null("step_ts"))
        .withColumn("seconds", seconds_between(col("window_start_ts"), col("step_ts")))
    )
