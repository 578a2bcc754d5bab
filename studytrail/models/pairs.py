"""Student-activity pair models keyed by the IDs in the raw logs, before attribution."""

from __future__ import annotations

from studytrail.functions.sql import sql_transform
from studytrail.functions.times import parse_timestamp_sql

# Maps each counted message type to its output column.
_TYPE_COUNTS = {
    "video_link": "video_link_count",
    "quiz_start_prompt": "quiz_prompt_count",
    "project_prompt": "project_prompt_count",
    "help": "help_message_count",
    "text": "text_message_count",
}


@sql_transform
def activity_spine(*logs: str) -> str:
    """Return the distinct pairs across all logs, treating a null ID as a regular value."""
    union_sql = " UNION ALL ".join(
        f"SELECT student_id, activity_id FROM {log}" for log in logs
    )
    return f"SELECT DISTINCT student_id, activity_id FROM ({union_sql})"


@sql_transform
def message_signals(messages: str) -> str:
    """Aggregate message counts, flags and first and last timestamps per pair, including duplicates.

    This is a single aggregation, so it runs unchanged on a streaming DataFrame.
    """
    type_counts = ", ".join(
        f"count_if(message_type = '{message_type}') AS {column}"
        for message_type, column in _TYPE_COUNTS.items()
    )
    return f"""
        SELECT student_id, activity_id,
            count(*) AS total_messages,
            count_if(is_outbound) AS outbound_message_count,
            count_if(is_inbound) AS inbound_message_count,
            int(bool_or(is_outbound)) AS is_reached,
            int(bool_or(is_inbound)) AS has_any_inbound,
            min(if(is_outbound, sent_ts, NULL)) AS first_outbound_ts,
            min(sent_ts) AS first_message_ts,
            max(sent_ts) AS last_message_ts,
            {type_counts}
        FROM (
            SELECT student_id, activity_id, message_type,
                direction <=> 'outbound' AS is_outbound,
                direction <=> 'inbound' AS is_inbound,
                {parse_timestamp_sql("message_ts")} AS sent_ts
            FROM {messages}
        )
        GROUP BY student_id, activity_id"""
