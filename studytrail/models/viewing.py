"""Sessionization of video events into runs of non-decreasing progress.

Events for each student-activity pair are ordered by timestamp, progress and type. A session starts
at the first event, after an event with null progress, and whenever progress decreases.

An account shared by classroom screens can make one pair a hot key, too large to sort in one task.
Its events are instead sorted within time slices and summarized per slice. Only the summaries are
then scanned in order to propagate session numbers across slices.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from studytrail.functions.sql import sql_transform
from studytrail.functions.times import time_bucket_sql
from studytrail.models.attribution import attributed_video
from studytrail.operators.skew import Slicing, auto_slicing
from studytrail.rules import DEFAULT_RULES, Rules

_EVENT_ORDER_BY = (
    "ORDER BY event_ts, progress_percent NULLS LAST, event_type NULLS LAST"
)

# Rank sessions by event count, then by maximum progress, with null progress ranked highest.
_BEST_SESSION = """max(struct(
    session_event_count, session_max_progress IS NULL, session_max_progress,
    -session_number, session_number))"""


def _session_start_flag(progress_col: str, previous_col: str) -> str:
    return f"if({previous_col} IS NULL OR {progress_col} < {previous_col}, 1, 0)"


def _steps(events: str, slice_minutes: int, distinct: bool = False) -> str:
    """Add previous progress, boundary flags and a running session break count within each slice."""
    slice_window = f"PARTITION BY slice, pair {_EVENT_ORDER_BY}"
    sliced_events = f"""(
        SELECT {time_bucket_sql("event_ts", slice_minutes)} AS slice,
            array(student_id, activity_id) AS pair, event_ts, event_type, progress_percent
        FROM {events})"""
    if distinct:
        sliced_events = f"""(
            SELECT DISTINCT * FROM (SELECT /*+ REPARTITION(slice, pair) */ * FROM {sliced_events}))"""
    return f"""
        SELECT *,
            sum(if(opens_slice, 0, {_session_start_flag("progress_percent", "progress_before")}))
                OVER ({slice_window} ROWS UNBOUNDED PRECEDING) AS breaks
        FROM (
            SELECT *,
                lag(progress_percent) OVER ({slice_window}) AS progress_before,
                lag(true) OVER ({slice_window}) IS NULL AS opens_slice,
                lead(true) OVER ({slice_window}) IS NULL AS closes_slice
            FROM {sliced_events}
        )"""


@sql_transform
def slice_summaries(events: str, slice_minutes: int, distinct: bool = False) -> str:
    """Return one row per pair and time slice with the state needed to link sessions across slices.

    If ``distinct`` is set, events are deduplicated within each slice.
    """
    return f"""
        SELECT slice, pair,
            count(*) AS events,
            max(breaks) AS breaks,
            max(progress_percent) AS max_progress,
            max(if(opens_slice, progress_percent, NULL)) AS first_progress,
            max(if(closes_slice, progress_percent, NULL)) AS last_progress,
            max(event_ts) AS last_event_ts
        FROM ({_steps(events, slice_minutes, distinct)})
        GROUP BY slice, pair"""


def _link_slices(summaries: str) -> str:
    """Add the previous slice's last progress and the starting session number to each slice."""
    return f"""
        SELECT *,
            sum(breaks + {_session_start_flag("first_progress", "progress_before")}) OVER (
                PARTITION BY pair ORDER BY slice ROWS UNBOUNDED PRECEDING
            ) - breaks AS first_session
        FROM (
            SELECT *, lag(last_progress) OVER (PARTITION BY pair ORDER BY slice) AS progress_before
            FROM {summaries}
        )"""


@sql_transform
def viewing_state(summaries: str) -> str:
    """Aggregate ``slice_summaries`` to event and session counts and playback position per pair."""
    return f"""
        SELECT pair[0] AS student_id, pair[1] AS activity_id,
            sum(events) AS event_count,
            max(first_session + breaks) AS session_count,
            max(max_progress) AS max_progress,
            max(last_event_ts) AS last_event_ts,
            max_by(last_progress, slice) AS last_progress
        FROM ({_link_slices(summaries)})
        GROUP BY pair"""


@auto_slicing
@sql_transform
def progress_sessions(events: str, *, slicing: Slicing) -> str:
    """Add the previous progress and a 1-based session number to each attributed event."""
    if not slicing.is_needed:
        pair_window = f"PARTITION BY student_id, activity_id {_EVENT_ORDER_BY}"
        return f"""
            SELECT *,
                sum({_session_start_flag("progress_percent", "previous_progress")})
                    OVER ({pair_window} ROWS UNBOUNDED PRECEDING) AS session_number
            FROM (
                SELECT student_id, activity_id, event_ts, event_type, progress_percent,
                    lag(progress_percent) OVER ({pair_window}) AS previous_progress
                FROM {events}
            )"""
    linked_slices = _link_slices(slice_summaries.sql(events, slicing.slice_minutes))
    return f"""
        SELECT /*+ MERGE(link) */
            pair[0] AS student_id, pair[1] AS activity_id, event_ts, event_type, progress_percent,
            if(opens_slice, link.progress_before, step.progress_before) AS previous_progress,
            link.first_session + step.breaks AS session_number
        FROM ({_steps(events, slicing.slice_minutes)}) AS step
        JOIN ({linked_slices}) AS link USING (slice, pair)"""


def _aggregate_sessions(events: str, slicing: Slicing) -> str:
    return f"""
        SELECT student_id, activity_id, session_number,
            count(*) AS session_event_count,
            max(progress_percent) AS session_max_progress,
            min(event_ts) AS session_start_ts,
            max(event_ts) AS session_end_ts,
            min(event_ts) FILTER (WHERE event_type = 'video_started') AS started_ts,
            max(event_ts) FILTER (WHERE event_type = 'video_completed') AS completed_ts
        FROM {progress_sessions.sql(events, slicing=slicing)}
        GROUP BY student_id, activity_id, session_number"""


def _compact_sessions(events: str, slice_minutes: int) -> str:
    """Sessionize in a single pass, collapsing each slice's interior sessions into the best one.

    ``sessions`` and ``max_progress`` cover all sessions that a row represents. Only a slice's first
    and last sessions can cross its boundaries, so it produces at most three rows per pair.
    """
    timestamp_aggs = "min(started_ts) AS started_ts, max(completed_ts) AS completed_ts"
    partial_sessions = f"""
        SELECT slice, pair,
            CASE WHEN breaks = 0 THEN 0 WHEN bool_or(closes_slice) THEN 2 ELSE 1 END AS part,
            count(*) AS events,
            max(progress_percent) AS max_progress,
            max(if(opens_slice, progress_percent, NULL)) AS first_progress,
            max(if(closes_slice, progress_percent, NULL)) AS last_progress,
            min(event_ts) FILTER (WHERE event_type = 'video_started') AS started_ts,
            max(event_ts) FILTER (WHERE event_type = 'video_completed') AS completed_ts
        FROM ({_steps(events, slice_minutes)})
        GROUP BY slice, pair, breaks"""
    compacted_sessions = f"""
        SELECT pair[0] AS student_id, pair[1] AS activity_id, slice, part, {timestamp_aggs},
            count(*) AS sessions,
            max(struct(events, max_progress IS NULL, max_progress)) AS best,
            max(max_progress) AS max_progress,
            max(first_progress) AS first_progress,
            max(last_progress) AS last_progress
        FROM ({partial_sessions})
        GROUP BY slice, pair, part"""
    pair_window = "PARTITION BY student_id, activity_id ORDER BY slice, part"
    numbered_sessions = f"""
        SELECT *,
            sum(if(part > 0, 1, {_session_start_flag("first_progress", "progress_before")}))
                OVER ({pair_window} ROWS UNBOUNDED PRECEDING) AS session_number
        FROM (SELECT *, lag(last_progress) OVER ({pair_window}) AS progress_before FROM ({compacted_sessions}))"""
    return f"""
        SELECT student_id, activity_id, session_number, {timestamp_aggs},
            max(sessions) AS sessions,
            max(max_progress) AS max_progress,
            sum(best.events) AS session_event_count,
            max(best.max_progress) AS session_max_progress
        FROM ({numbered_sessions})
        GROUP BY student_id, activity_id, session_number"""


@auto_slicing
@sql_transform
def session_stats(events: str, *, slicing: Slicing) -> str:
    """Return the event count, maximum progress and time range of each session."""
    return f"SELECT * EXCEPT (started_ts, completed_ts) FROM ({_aggregate_sessions(events, slicing)})"


@auto_slicing
@sql_transform
def session_counts(events: str, *, slicing: Slicing) -> str:
    """Count events and sessions per pair."""
    return f"""
        SELECT student_id, activity_id,
            count(*) AS event_count, max(session_number) AS session_count
        FROM {progress_sessions.sql(events, slicing=slicing)}
        GROUP BY student_id, activity_id"""


@auto_slicing
@sql_transform
def best_sessions(events: str, *, slicing: Slicing) -> str:
    """Return each pair's best session and session count, breaking ties by earliest session."""
    return f"""
        SELECT student_id, activity_id,
            best.session_number, best.session_event_count, best.session_max_progress, session_count
        FROM (
            SELECT student_id, activity_id, {_BEST_SESSION} AS best, count(*) AS session_count
            FROM ({_aggregate_sessions(events, slicing)})
            GROUP BY student_id, activity_id
        )"""


@auto_slicing
@sql_transform
def video_signals(events: str, *, slicing: Slicing) -> str:
    """Return the first start, last completion, maximum progress and session metrics per pair.

    Pairs with a null ``activity_id`` report zero sessions.
    """
    if slicing.is_needed:
        sessions = _compact_sessions(events, slicing.slice_minutes)
    else:
        sessions = f"""
            SELECT *, 1 AS sessions, session_max_progress AS max_progress
            FROM ({_aggregate_sessions(events, slicing)})"""
    return f"""
        SELECT student_id, activity_id,
            min(started_ts) AS video_started_ts,
            max(completed_ts) AS video_completed_ts,
            max(max_progress) AS video_max_progress,
            if(activity_id IS NULL, 0, sum(sessions)) AS video_session_count,
            if(activity_id IS NULL, NULL, {_BEST_SESSION}.session_max_progress)
                AS best_session_max_progress,
            int(min(started_ts) IS NOT NULL) AS has_video_started,
            int(max(completed_ts) IS NOT NULL) AS has_video_completed
        FROM ({sessions})
        GROUP BY student_id, activity_id"""


@auto_slicing
def build_from_logs(
    model: Callable[..., DataFrame],
    messages: DataFrame,
    video: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    slicing: Slicing,
) -> DataFrame:
    """Attribute video events and apply a ``model`` from this module with the same partitioning."""
    return model(
        attributed_video(messages, video, rules, slicing=slicing), slicing=slicing
    )
