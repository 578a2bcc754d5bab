SELECT student_id, activity_id, session_number,
    count(*) AS session_event_count, max(progress_percent) AS session_max_progress,
    min(event_ts) AS session_start_ts, max(event_ts) AS session_end_ts
FROM video_progress_sessions
GROUP BY ALL
