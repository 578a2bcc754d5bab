"""Data quality expectations for the source tables, shared by the checks and the quarantine."""

from __future__ import annotations

from typing import NamedTuple

from studytrail.sources.schemas import ASSESSMENTS, MESSAGES, ROSTER, VIDEO


class RangeRule(NamedTuple):
    """A numeric range constraint. ``broken_limit`` is SQL returning the violated bound, or null."""

    name: str
    column: str
    broken_limit: str


REQUIRED_COLUMNS = {
    ROSTER: ("student_id",),
    MESSAGES: ("student_id", "activity_id", "message_ts"),
    VIDEO: ("student_id", "activity_id", "event_ts", "event_type"),
    ASSESSMENTS: ("student_id", "activity_id", "event_ts", "event_type"),
}

UNIQUE_KEYS = {
    ROSTER: ("student_id",),
    MESSAGES: ("student_id", "activity_id", "message_ts", "direction", "message_type"),
    VIDEO: ("student_id", "event_ts", "event_type", "progress_percent"),
    ASSESSMENTS: ("student_id", "event_ts", "assessment_type", "event_type"),
}

# Categorical values that the models recognize.
ACCEPTED_VALUES = {
    MESSAGES: {
        "direction": ("outbound", "inbound"),
        "message_type": (
            "video_link",
            "quiz_start_prompt",
            "project_prompt",
            "help",
            "text",
        ),
    },
    VIDEO: {"event_type": ("video_started", "video_progress", "video_completed")},
    ASSESSMENTS: {
        "assessment_type": ("quiz", "project"),
        "event_type": ("started", "completed", "scored"),
    },
}

RANGE_RULES = {
    VIDEO: RangeRule(
        "progress_range",
        "progress_percent",
        "CASE WHEN progress_percent < 0 THEN 0D WHEN progress_percent > 100 THEN 100D END",
    ),
    ASSESSMENTS: RangeRule(
        "score_above_max", "score", "if(score > max_score, max_score, NULL)"
    ),
}

# Freshness thresholds: hours that a log's latest load may lag behind the latest load of any log.
WARN_AFTER_HOURS = 12
ERROR_AFTER_HOURS = 24

# A row is late-arriving when it is loaded more than this many hours after its event time.
LATE_AFTER_HOURS = 24
