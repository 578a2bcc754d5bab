"""Tests for the silver and gold model logic, using hand-calculated expected results."""

from __future__ import annotations

from datetime import datetime

import pytest

from studytrail import Rules
from studytrail.models import assessments, attribution, marts, pairs, viewing
from studytrail.reports.video import watched_coverage
from studytrail.sources.schemas import ROSTER
from tests.support import (
    assert_rows_equal,
    assessment_row,
    at,
    roster_row,
    create_logs,
    message,
    video_row,
    prompt_row,
    create_source_df,
)

HOURS_PER_WEEK = 7 * 24


def _build_viewing(spark, model, rows):
    logs = create_logs(spark, rows)
    return viewing.build_from_logs(model, logs.messages, logs.video)


def _attribute_assessments(spark, rows):
    logs = create_logs(spark, rows)
    return attribution.attributed_assessments(logs.messages, logs.assessments)


def test_windows_end_at_next_window_and_last_ends_at_horizon(spark, either_slicing):
    rows = [
        prompt_row("s", "a", 0),
        prompt_row("s", "a", 30),
        prompt_row("s", "c", 240),
        prompt_row("s", "b", 240),
        prompt_row("s", "untimed", "soon"),
        message("s", "chat", 5, "outbound", "text"),
        message("s", "echo", 6, "inbound", "video_link"),
        prompt_row(None, None, 1),
    ]
    assert_rows_equal(
        attribution.activity_windows(create_logs(spark, rows).messages),
        [
            ("s", "a", at(0), at(240)),
            ("s", "b", at(240), at(240)),
            ("s", "c", at(240), at(240 + HOURS_PER_WEEK)),
            ("s", "untimed", None, None),
            (None, None, at(1), at(1 + HOURS_PER_WEEK)),
        ],
    )


def test_rules_configure_prompt_types_and_horizon(spark):
    rows = [prompt_row("s", "a", 0), message("s", "b", 5, "outbound", "quiz_start")]
    rules = Rules(prompt_types=("quiz_start",), horizon_days=1)
    windows = attribution.activity_windows(create_logs(spark, rows).messages, rules)
    assert_rows_equal(windows, [("s", "b", at(5), at(29))])


@pytest.mark.parametrize("impossible", [{"prompt_types": ()}, {"horizon_days": 0}])
def test_invalid_rules_raise_value_error(impossible):
    with pytest.raises(ValueError):
        Rules(**impossible)


def test_events_are_attributed_to_their_window_or_dropped(spark, either_slicing):
    times = [-1, 0, 216, 240, 240 + HOURS_PER_WEEK - 1, 240 + HOURS_PER_WEEK, None]
    rows = [
        prompt_row("s", "a", 0),
        prompt_row("s", "b", 240),
        *(video_row("s", time, 35.2) for time in times),
    ]
    rows += [
        video_row("unprompted", 1, 5.0),
        prompt_row(None, "a", 0),
        video_row(None, 1, 5.0),
    ]
    logs = create_logs(spark, rows)
    assert_rows_equal(
        attribution.attributed_video(logs.messages, logs.video).drop("event_type"),
        [("s", activity, at(time), 35.2) for activity, time in zip("aabb", times[1:])],
    )


def test_video_deduplication_prefers_minus_one_over_null(spark):
    rows = [
        prompt_row("s", "a", 0),
        video_row("s", 1, None),
        video_row("s", 1, -1.0),
        video_row("s", 2, None),
    ]
    rows += [
        video_row("s", 3, 50.0),
        video_row("s", " 2026-08-03T03:00:00.0Z", 50.0, activity="stale"),
    ]
    logs = create_logs(spark, rows)
    events = attribution.attributed_video(logs.messages, logs.video)
    assert_rows_equal(
        events.select("event_ts", "progress_percent"),
        [(at(1), -1.0), (at(2), None), (at(3), 50.0)],
    )


def test_assessment_deduplication_keeps_highest_scoring_row(spark):
    duplicate_scores = [(None, 50.0), (6.0, 20.0), (8.0, None), (8.0, 10.0)]
    rows = [
        prompt_row("s", "a", 0),
        *(
            assessment_row("s", 1, "quiz", "scored", scores)
            for scores in duplicate_scores
        ),
    ]
    assert_rows_equal(
        _attribute_assessments(spark, rows).select("score", "max_score"), [(8.0, 10.0)]
    )


def test_session_starts_when_progress_decreases_or_previous_is_null(
    spark, either_slicing
):
    timeline = [
        (1, 10.0),
        (1.5, None),
        (2, 5.0),
        (90, 5.0),
        (91, 3.0),
        (91, 40.0),
        (91.5, 20.0),
    ]
    rows = [
        prompt_row("s", "a", 0),
        *(video_row("s", *event) for event in reversed(timeline)),
    ]
    sessions = _build_viewing(spark, viewing.progress_sessions, rows)
    sorted_rows = sessions.orderBy("event_ts", "progress_percent").collect()
    assert [row.session_number for row in sorted_rows] == [1, 1, 2, 2, 3, 3, 4]
    assert [row.previous_progress for row in sorted_rows] == [
        None,
        10,
        None,
        5,
        5,
        3,
        40,
    ]


def test_best_session_ranks_by_event_count_then_progress_nulls_first(spark):
    progress = {
        "longest": [90.0, 10.0, 20.0],
        "furthest": [60.0, 30.0],
        "unknown": [None, 99.0],
    }
    rows = [prompt_row(student, "a", 0) for student in progress]
    rows += [
        video_row(s, hour, value)
        for s in progress
        for hour, value in enumerate(progress[s])
    ]
    assert_rows_equal(
        _build_viewing(spark, viewing.best_sessions, rows).drop("activity_id"),
        [
            ("longest", 2, 2, 20.0, 2),
            ("furthest", 1, 1, 60.0, 2),
            ("unknown", 1, 1, None, 2),
        ],
    )


def test_video_signals_use_first_start_and_last_completion(spark):
    steps = [(0.0, "video_started"), (100.0, "video_completed")] * 2
    rows = [prompt_row("s", "a", 0), prompt_row("t", None, 0)]
    rows += [
        video_row(student, hour, *step)
        for student in "st"
        for hour, step in enumerate(steps, 1)
    ]
    assert_rows_equal(
        _build_viewing(spark, viewing.video_signals, rows),
        [
            ("s", "a", at(1), at(4), 100.0, 2, 100.0, 1, 1),
            ("t", None, at(1), at(4), 100.0, 0, None, 1, 1),
        ],
    )


def test_assessment_flags_distinguish_no_events_from_missing_step(spark):
    rows = [prompt_row("s", "a", 0), prompt_row("t", "a", 0), prompt_row("u", None, 0)]
    rows += [
        assessment_row("s", 1, "quiz", "started"),
        assessment_row("s", 2, "quiz", "scored", (9.0, 10.0)),
        assessment_row("s", 3, "quiz", "scored", (None, 20.0)),
        assessment_row("t", 1, "poll", "completed"),
        assessment_row("u", 1, "project", "scored", (4.0, 5.0)),
    ]
    null_signals = (None,) * 6
    assert_rows_equal(
        assessments.assessment_signals(_attribute_assessments(spark, rows)),
        [
            ("s", "a", at(1), None, 1, 0, None, 20.0, *null_signals),
            ("t", "a", *null_signals, *null_signals),
            ("u", None, *null_signals, None, None, 0, 0, None, None),
        ],
    )


def test_message_signals_count_duplicates_and_null_timestamps(spark):
    rows = [
        prompt_row("s", "a", 2),
        prompt_row("s", "a", 2),
        prompt_row("s", "a", None),
    ]
    rows += [message("s", "a", 1, "inbound", "help"), message("s", "a", 3, None, None)]
    assert_rows_equal(
        pairs.message_signals(create_logs(spark, rows).messages),
        [("s", "a", 5, 3, 1, 1, 1, at(2), at(1), at(3), 3, 0, 0, 1, 0)],
    )


def test_engagement_lists_source_activity_ids_but_attributes_by_window(
    spark, either_slicing
):
    rows = [
        prompt_row("s", "a", 0),
        video_row("s", 1, 0.0, "video_started", activity="stale"),
        assessment_row("s", 2, "quiz", "completed", activity="a"),
        video_row("s", 8, 0.0, "video_started", activity="a"),
        video_row("s", 9, 70.0, activity="a"),
        assessment_row("s", 9, "quiz", "scored", activity="a"),
        message("s", "chat", 3, "outbound", "text"),
        prompt_row("s", None, 100),
        video_row("s", 101, 100.0, "video_completed", activity=None),
        prompt_row("unset", "a", "1900-01-01 00:00:00"),
    ]
    empty_signals = (0, None, 0, None, 0, 0, 0, None)
    assert_rows_equal(
        marts.activity_engagement(create_logs(spark, rows)),
        [
            ("s", "a", 1, at(0), 0, 70.0, 0, 1, 0, at(2)),
            ("s", "chat", 1, at(3), 0, None, 0, 0, 0, at(3)),
            ("s", "stale", *empty_signals),
            ("s", None, *empty_signals),
            ("unset", "a", 1, datetime(1900, 1, 1), 0, None, 0, 0, 0, None),
        ],
    )


def test_funnel_steps_are_counted_independently(spark):
    rows = [prompt_row(student, "a", 0) for student in "stuv"] + [
        video_row("w", 1, 50.0, activity="b")
    ]
    rows += [
        video_row("s", 1, 0.1, activity="a"),
        video_row("t", 1, 0.0, "video_completed", activity="a"),
    ]
    rows += [
        assessment_row(student, 2, "quiz", "completed", activity="a")
        for student in "tu"
    ]
    assert_rows_equal(
        marts.activity_funnel(marts.activity_engagement(create_logs(spark, rows))),
        [
            ("a", 4, 1, 2, 2, 0, 0.25, 2.0, 1.0, 0.0),
            ("b", 0, 0, 0, 0, 0, None, None, None, None),
        ],
    )


def test_cumulative_engagement_preserves_roster_grain(spark):
    rows = [
        prompt_row(student, "a", 0)
        for student in ("keen", "almost", "older", "unlisted")
    ]
    rows += [video_row("keen", 1, 80.0), video_row("almost", 1, 79.9)]
    rows += [
        *map(roster_row, ("keen", "keen", "almost", "idle", None)),
        roster_row("older", grade=8),
    ]
    engagement = marts.activity_engagement(create_logs(spark, rows))
    null_metrics = (None, None, None)
    assert_rows_equal(
        marts.cumulative_engagement(create_source_df(spark, ROSTER, rows), engagement),
        [("keen", 1, 0, 0)] * 2
        + [("almost", 0, 0, 0), ("idle", *null_metrics), (None, *null_metrics)],
    )


def test_coverage_counts_replayed_segments_once_and_excludes_skips(
    spark, either_slicing
):
    progress_by_student = {
        "rewinds": [0, 30, 60, 40, 70, 100],
        "skips": [0, 10, 90, 100],
        "lost": [-1, 20, 250],
    }
    rows = [prompt_row(student, "a", 0) for student in progress_by_student] + [
        video_row(student, hour, float(progress))
        for student, progress_values in progress_by_student.items()
        for hour, progress in enumerate(progress_values)
    ]
    assert_rows_equal(
        watched_coverage(_build_viewing(spark, viewing.progress_sessions, rows)),
        [
            ("rewinds", "a", 100.0, 100, 0, False),
            ("skips", "a", 100.0, 20, 1, True),
            ("lost", "a", 250.0, 0, 0, True),
        ],
    )
