"""Build activity windows and attribute events to the window in which they occurred.

Video players and quiz pages often report a stale activity id, so events are attributed by timestamp
instead: each belongs to the activity that the student was most recently introduced to.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from studytrail.functions.sql import sql_transform
from studytrail.functions.times import parse_timestamp_sql
from studytrail.operators.intervals import join_intervals
from studytrail.operators.neighbours import with_neighbour
from studytrail.operators.skew import Slicing, repartition_by_student, auto_slicing
from studytrail.rules import DEFAULT_RULES, Rules


@sql_transform
def first_prompts(
    messages: str, rules: Rules = DEFAULT_RULES, *, slicing: Slicing | None = None
) -> str:
    """Return the first prompt timestamp per student and activity, or null if none can be parsed.

    If ``slicing`` is given, the result is partitioned for downstream steps.
    """
    prompts = f"""(
        SELECT student_id, activity_id, {parse_timestamp_sql("message_ts")} AS sent_ts
        FROM {messages}
        WHERE {rules.is_prompt})"""
    return f"""
        SELECT student_id, activity_id, min(sent_ts) AS first_prompt_ts
        FROM {repartition_by_student.sql(prompts, slicing) if slicing else prompts}
        GROUP BY student_id, activity_id"""


@auto_slicing
@sql_transform
def open_windows(
    prompts: str,
    rules: Rules = DEFAULT_RULES,
    *,
    within: Sequence[str] = (),
    slicing: Slicing,
) -> str:
    """Add a window to each first prompt, ending when the student's next window starts.

    The student's last window, flagged ``is_last``, ends after ``rules.horizon_days``. If two
    activities start at the same time, the one with the smaller id gets an empty window. ``within``
    lists additional partition keys for the windows.
    """
    with_next_prompt = with_neighbour.sql(
        prompts,
        keys=["student_id", *within],
        time="first_prompt_ts",
        ties=["activity_id"],
        value="first_prompt_ts",
        alias="next_prompt_ts",
        slicing=slicing,
    )
    horizon = f"first_prompt_ts + INTERVAL '{rules.horizon_days:d}' DAY"
    return f"""
        SELECT * EXCEPT (next_prompt_ts),
            first_prompt_ts AS window_start_ts,
            coalesce(next_prompt_ts, {horizon}) AS window_end_ts,
            next_prompt_ts IS NULL AS is_last
        FROM {with_next_prompt}"""


@auto_slicing
@sql_transform
def activity_windows(
    messages: str, rules: Rules = DEFAULT_RULES, *, slicing: Slicing
) -> str:
    """Return one half-open window ``[start, end)`` per prompted student-activity pair."""
    prompts = first_prompts.sql(messages, rules, slicing=slicing)
    return f"""
        SELECT student_id, activity_id, window_start_ts, window_end_ts
        FROM {open_windows.sql(prompts, rules, slicing=slicing)}"""


@auto_slicing
@sql_transform
def attribute_events(
    events: str,
    windows: str,
    how: str = "inner",
    *,
    slicing: Slicing,
    **options: object,
) -> str:
    """Join each event to the student's window that contains its ``event_ts``.

    ``options`` are passed through to ``join_intervals``.
    """
    bounds = {"start": "window_start_ts", "end": "window_end_ts"}
    return join_intervals.sql(
        events, windows, time="event_ts", **bounds, how=how, slicing=slicing, **options
    )


@sql_transform
def timestamped_events(log: str) -> str:
    """Parse ``event_ts`` and drop rows without a student id or a valid timestamp."""
    return f"""
        SELECT *
        FROM (SELECT * EXCEPT (event_ts), {parse_timestamp_sql("event_ts")} AS event_ts FROM {log})
        WHERE student_id IS NOT NULL AND event_ts IS NOT NULL"""


@sql_transform
def deduplicate_video_events(
    events: str, *, by: Sequence[str] = (), measures: Sequence[str] = ()
) -> str:
    """Deduplicate timestamped video events.

    The player reports unknown progress as either null or -1; if both occur, -1 is kept. ``by`` adds
    columns to the deduplication key, and ``measures`` adds aggregates over each duplicate group.
    """
    dedup_key = ", ".join(("student_id", *by, "event_ts", "event_type"))
    aggregates = ", ".join(("max(progress_percent) AS progress_percent", *measures))
    return f"""
        SELECT {dedup_key}, coalesce(progress_percent, -1) AS position, {aggregates}
        FROM {events}
        GROUP BY {dedup_key}, coalesce(progress_percent, -1)"""


@sql_transform
def deduplicate_assessment_events(
    events: str, *, by: Sequence[str] = (), measures: Sequence[str] = ()
) -> str:
    """Deduplicate timestamped quiz and project events, keeping the highest score.

    ``by`` extends the deduplication key; ``measures`` adds aggregates over each duplicate group.
    """
    dedup_key = ", ".join(
        ("student_id", *by, "event_ts", "assessment_type", "event_type")
    )
    best_score = "max(struct(score, max_score))"
    aggregates = ", ".join(
        (
            f"{best_score}.score AS score",
            f"{best_score}.max_score AS max_score",
            *measures,
        )
    )
    return f"""
        SELECT {dedup_key}, {aggregates}
        FROM {events}
        GROUP BY {dedup_key}"""


def _attribute_and_deduplicate(
    deduplicate: Callable[..., str],
    log: str,
    columns: str,
    windows: str,
    slicing: Slicing,
) -> str:
    """Attribute and deduplicate events, returning the student id, activity id and ``columns``.

    Duplicates share a timestamp and therefore a join bucket (``_lane``), so they can be removed
    after the join without another shuffle. Only heavily duplicated events must be deduplicated
    before bucketing.
    """
    events = f"(SELECT student_id, {columns} FROM {timestamped_events.sql(log)})"
    if slicing.is_needed and not slicing.has_piles:
        with_duplicates = attribute_events.sql(
            events, windows, with_lane=True, slicing=slicing
        )
        attributed = deduplicate(with_duplicates, by=["_lane", "activity_id"])
    else:
        attributed = attribute_events.sql(
            deduplicate(repartition_by_student.sql(events, slicing)),
            windows,
            slicing=slicing,
        )
    return f"SELECT student_id, activity_id, {columns} FROM {attributed}"


@auto_slicing
@sql_transform
def video_events(video: str, windows: str, *, slicing: Slicing) -> str:
    """Deduplicate and attribute video events, dropping those that match no window."""
    columns = "event_ts, event_type, progress_percent"
    return _attribute_and_deduplicate(
        deduplicate_video_events.sql, video, columns, windows, slicing
    )


@auto_slicing
@sql_transform
def assessment_events(assessments: str, windows: str, *, slicing: Slicing) -> str:
    """Deduplicate and attribute assessment events, dropping those that match no window."""
    columns = "event_ts, assessment_type, event_type, score, max_score"
    deduplicate = deduplicate_assessment_events.sql
    return _attribute_and_deduplicate(
        deduplicate, assessments, columns, windows, slicing
    )


@auto_slicing
def attributed_video(
    messages: DataFrame,
    video: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    slicing: Slicing,
) -> DataFrame:
    """Compute ``video_events`` directly from the raw message and video logs."""
    return video_events(
        video, activity_windows(messages, rules, slicing=slicing), slicing=slicing
    )


@auto_slicing
def attributed_assessments(
    messages: DataFrame,
    assessments: DataFrame,
    rules: Rules = DEFAULT_RULES,
    *,
    slicing: Slicing,
) -> DataFrame:
    """Compute ``assessment_events`` directly from the raw message and assessment logs."""
    windows = activity_windows(messages, rules, slicing=slicing)
    return assessment_events(assessments, windows, slicing=slicing)
