SELECT student_id, activity_id,
    min(event_ts) FILTER (event_type = 'video_started') AS video_started_ts,
    max(event_ts) FILTER (event_type = 'video_completed') AS video_completed_ts,
    max(progress_percent) AS video_max_progress,
    (video_started_ts IS NOT NULL)::INT AS has_video_started,
    (video_completed_ts IS NOT NULL)::INT AS has_video_completed
FROM silver_video_events
GROUP BY student_id, activity_id
