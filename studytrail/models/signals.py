"""Signals aggregated per student-activity pair, used by the marts and most reports.

Every signal is a min or max aggregate and is unaffected by duplicates, so the marts can skip the
deduplication and sessionization done by the silver views. Signals from different logs or batches
can also be merged by re-aggregating instead of joining.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when

from studytrail.functions.columns import flag, all_not_null, union_by_name
from studytrail.functions.times import parse_timestamp
from studytrail.models.attribution import (
    activity_windows,
    attribute_events,
    open_windows,
)
from studytrail.operators.skew import (
    Slicing,
    collapse_duplicates,
    repartition_by_student,
    auto_slicing,
)
from studytrail.rules import DEFAULT_RULES, Rules
from studytrail.sources.schemas import STUDENT_ACTIVITY_KEY
from studytrail.sources.tables import Logs

# Activity steps and their timestamp aggregates: earliest for starts, latest for completions.
STEPS = {
    "video_started": F.min,
    "video_completed": F.max,
    "quiz_started": F.min,
    "quiz_completed": F.max,
    "project_started": F.min,
    "project_completed": F.max,
}

# SQL predicates that match the events for each step.
_VIDEO_STEP_CONDITIONS = {
    step: f"event_type = '{step}'" for step in ("video_started", "video_completed")
}
_ASSESSMENT_STEP_CONDITIONS = {
    f"{assessment_type}_{event_type}": f"(assessment_type = '{assessment_type}' AND event_type = '{event_type}')"
    for assessment_type in ("quiz", "project")
    for event_type in ("started", "completed")
}

# Aggregate function for each signal.
MESSAGE_SIGNALS = {
    "first_prompt_ts": F.min,
    "first_outbound_ts": F.min,
    "last_message_ts": F.max,
    "was_reached": F.max,
    "has_replied": F.max,
}
EVENT_SIGNALS = {
    "video_max_progress": F.max,
    **{f"{step}_ts": agg_func for step, agg_func in STEPS.items()},
}


def message_row_signals(messages: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive row-level signals from each message, keyed by its logged IDs."""
    is_outbound = col("direction") == "outbound"
    sent_ts = col("sent_ts")
    return messages.withColumn("sent_ts", parse_timestamp("message_ts")).select(
        *STUDENT_ACTIVITY_KEY,
        when(expr(rules.is_prompt), sent_ts).alias("first_prompt_ts"),
        when(is_outbound, sent_ts).alias("first_outbound_ts"),
        sent_ts.alias("last_message_ts"),
        is_outbound.alias("was_reached"),
        (col("direction") == "inbound").alias("has_replied"),
    )


def log_row_signals(logs: Logs, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Derive row-level signals from all logs. Events contribute only their logged IDs."""
    event_keys = (
        events.select(STUDENT_ACTIVITY_KEY) for events in (logs.video, logs.assessments)
    )
    return union_by_name([message_row_signals(logs.messages, rules), *event_keys])


def is_step(*step_names: str) -> Column:
    """Return a predicate matching ``learning_steps`` rows for any of the given steps."""
    return col("step").isin(*map(list(STEPS).index, step_names))


def video_steps(video: DataFrame) -> DataFrame:
    """Select the student, timestamp, step and progress of attributable video events."""
    return _filter_attributable(_video_step_rows(video))


def learning_steps(logs: Logs) -> DataFrame:
    """Union video and assessment steps so that a single interval join can attribute them."""
    assessment_events = logs.assessments.where(
        " OR ".join(_ASSESSMENT_STEP_CONDITIONS.values())
    )
    return _filter_attributable(
        _event_step_rows(logs._replace(assessments=assessment_events))
    )


def _filter_attributable(rows: DataFrame) -> DataFrame:
    return rows.where(all_not_null("student_id", "event_ts")).drop("named_activity_id")


def _video_step_rows(video: DataFrame) -> DataFrame:
    return _encode_steps(video, _VIDEO_STEP_CONDITIONS, col("progress_percent"))


def _event_step_rows(logs: Logs) -> DataFrame:
    assessment_steps = _encode_steps(
        logs.assessments, _ASSESSMENT_STEP_CONDITIONS, lit(None).cast("double")
    )
    return _video_step_rows(logs.video).unionByName(assessment_steps)


def _encode_steps(
    events: DataFrame, marks: dict[str, str], progress: Column
) -> DataFrame:
    """Encode each event's step as its index in ``STEPS`` to reduce shuffle size."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {list(STEPS).index(step)}Y"
        for step, condition in marks.items()
    )
    return events.select(
        "student_id",
        col("activity_id").alias("named_activity_id"),
        parse_timestamp("event_ts").alias("event_ts"),
        expr(f"CASE {when_clauses} END").alias("step"),
        progress.alias("progress_percent"),
    )


@auto_slicing
def event_signals(
    steps: DataFrame, windows: DataFrame, how: str = "inner", *, slicing: Slicing
) -> DataFrame:
    """Join ``steps`` to the ``windows`` that contain them and derive row-level event signals."""
    timestamp_cols = {
        f"{step}_ts": when(is_step(step), col("event_ts")) for step in STEPS
    }
    attributed = attribute_events(
        collapse_duplicates(steps, slicing), windows, how, slicing=slicing
    )
    return attributed.withColumns(
        {"video_max_progress": col("progress_percent"), **timestamp_cols}
    )


def aggregate_signals(*signals: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Aggregate row-level or previously aggregated signals to one row per pair.

    Additional columns listed in ``also`` are aggregated with ``max``.
    """
    combined = union_by_name(signals)
    agg_funcs = {**MESSAGE_SIGNALS, **EVENT_SIGNALS, **dict.fromkeys(also, F.max)}
    available_cols = set(combined.columns)
    return combined.groupBy(STUDENT_ACTIVITY_KEY).agg(
        *(
            agg_func(name).alias(name)
            for name, agg_func in agg_funcs.items()
            if name in available_cols
        )
    )


def _join_window_events(
    messages: DataFrame, events: DataFrame, how: str, rules: Rules, slicing: Slicing
) -> DataFrame:
    """Aggregate message signals per pair and join them to the events in each pair's window."""
    message_signals = aggregate_signals(
        repartition_by_student(message_row_signals(messages, rules), slicing)
    )
    windows = open_windows(message_signals, rules, slicing=slicing)
    return event_signals(
        repartition_by_student(events, slicing), windows, how, slicing=slicing
    )


@auto_slicing
def pair_signals(
    logs: Logs, rules: Rules = DEFAULT_RULES, *, slicing: Slicing
) -> DataFrame:
    """Compute all signals for every pair in the logs, scanning each log once.

    Events are attributed by window. If an event's logged pair differs, that key is also retained.
    """
    attributed = _join_window_events(
        logs.messages, _event_step_rows(logs), "full", rules, slicing
    )
    attribution_flags = expr("""CASE
        WHEN is_last IS NULL THEN array(false)
        WHEN copies IS NULL OR named_activity_id <=> activity_id THEN array(true)
        ELSE array(true, false) END""")
    is_attributed = col("counts")
    signal_cols = [*MESSAGE_SIGNALS, *EVENT_SIGNALS, "window_end_ts"]
    row_signals = attributed.withColumn("counts", explode(attribution_flags)).select(
        "student_id",
        expr("if(counts, activity_id, named_activity_id) AS activity_id"),
        *(when(is_attributed, col(name)).alias(name) for name in signal_cols),
    )
    return aggregate_signals(row_signals, also=["window_end_ts"])


@auto_slicing
def prompted_signals(
    logs: Logs, rules: Rules = DEFAULT_RULES, *, slicing: Slicing
) -> DataFrame:
    """Compute all signals for pairs with non-null IDs and a window start."""
    attributed = _join_window_events(
        logs.messages, learning_steps(logs), "right", rules, slicing
    )
    return aggregate_signals(attributed, also=["window_end_ts"]).where(
        all_not_null(*STUDENT_ACTIVITY_KEY, "first_prompt_ts")
    )


@auto_slicing
def video_rollup(
    messages: DataFrame,
    video: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    slicing: Slicing,
) -> DataFrame:
    """Return start, completion and maximum progress for each pair with attributed video events."""
    windows = activity_windows(messages, rules, slicing=slicing)
    return aggregate_signals(
        event_signals(video_steps(video), windows, slicing=slicing)
    ).select(
        *STUDENT_ACTIVITY_KEY,
        "video_started_ts",
        "video_completed_ts",
        "video_max_progress",
        flag(all_not_null("video_started_ts")).alias("has_video_started"),
        flag(all_not_null("video_completed_ts")).alias("has_video_completed"),
    )
