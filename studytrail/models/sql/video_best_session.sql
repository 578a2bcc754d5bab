SELECT DISTINCT ON (student_id, activity_id)
    student_id, activity_id, session_number, session_event_count, session_max_progress,
    count(*) OVER (PARTITION BY student_id, activity_id) AS session_count
FROM video_session_stats
ORDER BY session_event_count DESC, session_max_progress DESC NULLS FIRST, session_number
