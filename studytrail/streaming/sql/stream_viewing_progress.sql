SELECT student_id, activity_id, count(*) AS event_count,
    count(*) FILTER (before IS NULL OR progress_percent < before) AS session_count,
    max(progress_percent) AS max_progress, max(happened_at) AS last_event_ts,
    last(progress_percent ORDER BY place) AS last_progress
FROM (
    SELECT *, row_number() OVER in_order AS place, lag(progress_percent) OVER in_order AS before
    FROM (
        SELECT DISTINCT student_id, activity_id, happened_at, event_type, progress_percent
        FROM log_rows
        WHERE table_name = 'bq_video_events'
            AND COLUMNS(['student_id', 'activity_id', 'happened_at']) IS NOT NULL
    )
    WINDOW in_order AS (
        PARTITION BY student_id, activity_id
        ORDER BY happened_at, progress_percent NULLS LAST, event_type NULLS LAST
    )
)
GROUP BY ALL
