-- Every row of the three logs, with its own time as read; unreadable text gives null.
SELECT *,
    CASE WHEN trim(time_text) >= '0001' THEN try_cast(regexp_extract(
        time_text,
        '^ *(\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?)(Z|[+-]\d\d:\d\d)? *$',
        1
    ) AS TIMESTAMP) END AS happened_at
FROM (
    SELECT 'bq_messages' AS table_name, * RENAME (message_ts AS time_text) FROM bq_messages
    UNION ALL BY NAME
    SELECT 'bq_video_events' AS table_name, * RENAME (event_ts AS time_text) FROM bq_video_events
    UNION ALL BY NAME
    SELECT 'bq_assessment_events' AS table_name, * RENAME (event_ts AS time_text)
    FROM bq_assessment_events
)
