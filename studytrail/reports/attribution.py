"""Diagnostics for time-window attribution: reassigned, dropped and unattributable events."""

from __future__ import annotations

import dataclasses
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from studytrail.functions.columns import first_match, all_not_null, union_by_name
from studytrail.functions.times import (
    max_time_bound,
    min_time_bound,
    days,
    parse_timestamp,
)
from studytrail.models.attribution import (
    activity_windows,
    attribute_events,
    deduplicate_assessment_events,
    deduplicate_video_events,
    first_prompts,
    open_windows,
    timestamped_events,
)
from studytrail.operators.neighbours import with_neighbour
from studytrail.operators.skew import (
    Slicing,
    collapse_duplicates,
    repartition_by_student,
    auto_slicing,
)
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.schemas import (
    ASSESSMENTS,
    MESSAGES,
    STUDENT_ACTIVITY_KEY,
    VIDEO,
)
from studytrail.sources.tables import Logs


def event_outcomes(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count each event log's rows by outcome: unchanged, reassigned, or the reason for dropping."""
    return _aggregate_across_students(_outcomes_by_student(logs, rules))


def event_moves(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Count reassigned event rows by original and attributed activity."""
    return _aggregate_across_students(_moves_by_student(logs, rules))


@auto_slicing
def _outcomes_by_student(logs: Logs, rules: Rules, *, slicing: Slicing) -> DataFrame:
    windows = with_neighbour(
        open_windows(
            first_prompts(logs.messages, rules, slicing=slicing), rules, slicing=slicing
        ),
        time="first_prompt_ts",
        ties=["activity_id"],
        value="true",
        alias="has_earlier",
        backwards=True,
        slicing=slicing,
    )
    window_start = col("window_start_ts")
    window_end = col("window_end_ts")

    def build_interval(start: Column, end: Column, drop_reason: str | None) -> Column:
        bounds = start.alias("window_start_ts"), end.alias("window_end_ts")
        return struct(*bounds, lit(drop_reason).cast("string").alias("outside"))

    intervals = array(
        when(
            col("has_earlier").isNull(),
            build_interval(min_time_bound(), window_start, "before_first"),
        ),
        build_interval(window_start, window_end, None),
        when(
            col("is_last"), build_interval(window_end, max_time_bound(), "after_last")
        ),
    )
    timeline = windows.select(*STUDENT_ACTIVITY_KEY, inline(intervals))
    attributed = attribute_events(
        _collapsed_event_rows(logs, slicing), timeline, "left", slicing=slicing
    )
    outcome = first_match(
        {
            "no_student": col("student_id").isNull(),
            "no_time": col("event_ts").isNull(),
            "no_window": window_start.isNull(),
            "same_activity": _is_activity_unchanged(),
        },
        otherwise="moved",
    )
    return _count_rows(attributed, coalesce("outside", outcome).alias("outcome"))


@auto_slicing
def _moves_by_student(logs: Logs, rules: Rules, *, slicing: Slicing) -> DataFrame:
    windows = activity_windows(logs.messages, rules, slicing=slicing)
    attributed = attribute_events(
        _collapsed_event_rows(logs, slicing), windows, slicing=slicing
    )
    return _count_rows(
        attributed.where(~_is_activity_unchanged()), "raw_activity_id", "activity_id"
    )


def _collapsed_event_rows(logs: Logs, slicing: Slicing) -> DataFrame:
    events = logs.with_times().stacked().where(col("table_name") != MESSAGES)
    renamed_columns = ["activity_id AS raw_activity_id", "happened_at AS event_ts"]
    return collapse_duplicates(
        events.selectExpr("table_name", "student_id", *renamed_columns), slicing
    )


def _is_activity_unchanged() -> Column:
    return col("raw_activity_id").eqNullSafe(col("activity_id"))


def _count_rows(rows: DataFrame, *group_columns: Column | str) -> DataFrame:
    return rows.groupBy("student_id", "table_name", *group_columns).agg(
        F.sum("copies").alias("row_count")
    )


def _aggregate_across_students(counts: DataFrame) -> DataFrame:
    return counts.groupBy(counts.drop("student_id", "row_count").columns).agg(
        F.sum("row_count").alias("row_count"),
        count("student_id").alias("student_count"),
    )


def horizon_sweep(
    logs: Logs,
    horizons: Sequence[int] = (1, 3, 7, 14, 28),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute attribution totals for each horizon in days, applied to ``last`` or ``all`` windows.

    A shorter horizon can drop an event but never reassigns it. Events are therefore attributed once
    with the longest horizon, and each scenario filters on the time elapsed since the prompt.
    """

    def build_totals_sql(horizon: int, scope: str) -> str:
        is_capped = "is_last" if scope == "last" else "true"
        event_count = f"if({is_capped}, within_{horizon}, events)"
        met_goal = f"if({is_capped}, goal_age < INTERVAL '{horizon}' DAY, goal_age IS NOT NULL)"
        return f"""struct(
            {horizon:d} AS horizon_days,
            '{scope}' AS scope,
            coalesce(sum({event_count}) FILTER (WHERE is_video), 0) AS video_events,
            coalesce(sum({event_count}) FILTER (WHERE NOT is_video), 0) AS assessment_events,
            count_if(is_video AND {met_goal}) AS pairs_watched,
            count_if(NOT is_video AND {met_goal}) AS pairs_quiz_completed)"""

    scenarios = (
        expr(build_totals_sql(horizon, scope))
        for horizon in horizons
        for scope in ("last", "all")
    )
    window_stats = _horizon_stats_by_window(logs, horizons, rules)
    return window_stats.agg(array(*scenarios).alias("settings")).select(
        inline("settings")
    )


@auto_slicing
def _horizon_stats_by_window(
    logs: Logs, horizons: Sequence[int], rules: Rules, *, slicing: Slicing
) -> DataFrame:
    """Compute event counts per horizon and time to the first goal event, by window and log."""
    video_events = deduplicate_video_events(
        repartition_by_student(timestamped_events(logs.video), slicing)
    ).selectExpr(
        "student_id",
        "event_ts",
        "true AS is_video",
        f"progress_percent > {rules.watched_above} AS is_goal",
    )
    assessment_events = deduplicate_assessment_events(
        repartition_by_student(timestamped_events(logs.assessments), slicing)
    ).selectExpr(
        "student_id",
        "event_ts",
        "false AS is_video",
        "assessment_type = 'quiz' AND event_type = 'completed' AS is_goal",
    )
    max_horizon_rules = dataclasses.replace(rules, horizon_days=max(horizons))
    windows = open_windows(
        first_prompts(logs.messages, rules, slicing=slicing),
        max_horizon_rules,
        slicing=slicing,
    )
    age = col("age")
    return union_by_name(
        attribute_events(events, windows, slicing=slicing)
        .withColumn("age", col("event_ts") - col("window_start_ts"))
        .groupBy(*STUDENT_ACTIVITY_KEY, "is_last", "is_video")
        .agg(
            F.min(when(col("is_goal") & all_not_null("activity_id"), age)).alias(
                "goal_age"
            ),
            count("*").alias("events"),
            *(
                count_if(age < days(horizon)).alias(f"within_{horizon}")
                for horizon in horizons
            ),
        )
        for events in (video_events, assessment_events)
    )


@auto_slicing
def reached_without_window(
    logs: Logs, rules: Rules = DEFAULT_RULES, *, slicing: Slicing
) -> DataFrame:
    """Return reached student-activity pairs with no usable window, and their raw event counts."""
    source = col("table_name")
    is_prompt = expr(rules.is_prompt)
    pairs = (
        logs._replace(
            messages=logs.messages.withColumn("sent_ts", parse_timestamp("message_ts"))
        )
        .stacked()
        .groupBy(STUDENT_ACTIVITY_KEY)
        .agg(
            bool_or(col("direction") == "outbound").alias("is_reached"),
            count_if(is_prompt).alias("prompts"),
            F.min(when(is_prompt, col("sent_ts"))).alias("first_prompt_ts"),
            count_if(source == VIDEO).alias("own_video_rows"),
            count_if(source == ASSESSMENTS).alias("own_assessment_rows"),
        )
    )
    reason = first_match(
        {
            "no_prompt": col("prompts") == 0,
            "no_time": col("window_start_ts").isNull(),
            "empty_window": col("window_start_ts") == col("window_end_ts"),
        }
    )
    return (
        open_windows(pairs.where("is_reached"), rules, slicing=slicing)
        .select(
            *STUDENT_ACTIVITY_KEY,
            reason.alias("reason"),
            "own_video_rows",
            "own_assessment_rows",
        )
        .where(all_not_null(*STUDENT_ACTIVITY_KEY, "reason"))
    )
