SELECT video_rollup.* EXCLUDE (has_video_started, has_video_completed),
    coalesce(session_count, 0) AS video_session_count,
    session_max_progress AS best_session_max_progress,
    has_video_started, has_video_completed
FROM video_rollup
LEFT JOIN video_best_session USING (student_id, activity_id)
