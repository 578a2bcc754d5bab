-- A session's number is the count of events so far that don't continue from the one before.
SELECT * EXCLUDE (place),
    count(*) FILTER (previous_progress IS NULL OR progress_percent < previous_progress)
        OVER (PARTITION BY student_id, activity_id ORDER BY place) AS session_number
FROM (
    SELECT *, row_number() OVER in_order AS place,
        lag(progress_percent) OVER in_order AS previous_progress
    FROM silver_video_events
    WINDOW in_order AS (
        PARTITION BY student_id, activity_id
        ORDER BY event_ts, progress_percent NULLS LAST, event_type NULLS LAST
    )
)
