SELECT student_id, activity_id,
    count(*) AS event_count, count(DISTINCT session_number) AS session_count
FROM video_progress_sessions
GROUP BY ALL
