SELECT student_id, happened_at AS action_ts,
    CASE
        WHEN direction = 'inbound' THEN 'message'
        WHEN table_name = 'bq_video_events' THEN 'video'
        WHEN event_type IN ('started', 'completed') THEN 'assessment'
    END AS source,
    min(loaded_at) AS first_loaded_at
FROM log_rows
WHERE student_id IS NOT NULL AND source IS NOT NULL
    AND happened_at BETWEEN loaded_at - INTERVAL 365 DAY AND loaded_at
GROUP BY ALL
