SELECT student_id, activity_id,
    CASE
        WHEN span.student_id IS NULL THEN 'no_prompt'
        WHEN window_start_ts IS NULL THEN 'no_time'
        WHEN window_start_ts = window_end_ts THEN 'empty_window'
    END AS reason,
    count(*) FILTER (table_name = 'bq_video_events') AS own_video_rows,
    count(*) FILTER (table_name = 'bq_assessment_events') AS own_assessment_rows
FROM log_rows
LEFT JOIN silver_activity_windows AS span USING (student_id, activity_id)
WHERE student_id IS NOT NULL AND activity_id IS NOT NULL AND reason IS NOT NULL
GROUP BY ALL
HAVING bool_or(direction = 'outbound')
