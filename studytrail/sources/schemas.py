"""Names and declared schemas of the source tables."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ROSTER = "crm_students"
MESSAGES = "bq_messages"
VIDEO = "bq_video_events"
ASSESSMENTS = "bq_assessment_events"
ROSTER_UPDATES = "crm_student_updates"
LANDING_FILES = "landing_files"
ERASURE_REQUESTS = "erasure_requests"

LOGS = (MESSAGES, VIDEO, ASSESSMENTS)
SOURCES = (ROSTER, *LOGS)

# The grain of most models: one row per student and activity.
STUDENT_ACTIVITY_KEY = ["student_id", "activity_id"]

# Each log's event-time column, stored as a string.
TIME_COLUMN = {MESSAGES: "message_ts", VIDEO: "event_ts", ASSESSMENTS: "event_ts"}

_TEXT = StringType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


# Schemas of the four sources as exported. Phone numbers are strings to preserve the plus sign.
EXPORT_SCHEMAS = {
    ROSTER: _build_schema(
        student_id=_TEXT,
        school_id=_TEXT,
        grade=LongType(),
        city=_TEXT,
        parent_phone=_TEXT,
        gender=_TEXT,
    ),
    MESSAGES: _build_schema(
        student_id=_TEXT,
        activity_id=_TEXT,
        message_ts=_TEXT,
        direction=_TEXT,
        message_type=_TEXT,
        payload=_TEXT,
    ),
    VIDEO: _build_schema(
        student_id=_TEXT,
        activity_id=_TEXT,
        event_ts=_TEXT,
        event_type=_TEXT,
        progress_percent=DoubleType(),
    ),
    ASSESSMENTS: _build_schema(
        student_id=_TEXT,
        activity_id=_TEXT,
        event_ts=_TEXT,
        assessment_type=_TEXT,
        event_type=_TEXT,
        score=DoubleType(),
        max_score=DoubleType(),
    ),
}

# Schemas as stored in the warehouse, where the logs also have a load timestamp.
TABLE_SCHEMAS = {
    ROSTER: EXPORT_SCHEMAS[ROSTER],
    **{
        log: StructType(
            [*EXPORT_SCHEMAS[log], StructField("loaded_at", TimestampNTZType())]
        )
        for log in LOGS
    },
    ROSTER_UPDATES: StructType(
        [
            StructField("update_id", LongType()),
            *EXPORT_SCHEMAS[ROSTER],
            StructField("is_deleted", BooleanType()),
            StructField("updated_at", TimestampNTZType()),
        ]
    ),
    LANDING_FILES: _build_schema(path=_TEXT, content=_TEXT),
    ERASURE_REQUESTS: _build_schema(
        request_id=LongType(), student_id=_TEXT, requested_at=TimestampNTZType()
    ),
}
