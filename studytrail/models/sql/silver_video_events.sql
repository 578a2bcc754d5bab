SELECT DISTINCT ON (student_id, event_ts, event_type, coalesce(progress_percent, -1))
    student_id, activity_id, event_ts, event_type, progress_percent
FROM placed_events
WHERE table_name = 'bq_video_events'
ORDER BY progress_percent NULLS LAST
