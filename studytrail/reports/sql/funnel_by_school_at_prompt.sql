SELECT version IS NOT NULL AS on_roster, school_id, grade, count(*) AS pairs_prompted,
    count(*) FILTER (video_max_progress > 0) AS pairs_watched,
    count(*) FILTER (quiz_is_completed = 1) AS pairs_quiz_completed,
    count(*) FILTER (project_is_completed = 1) AS pairs_project_submitted
FROM prompted_engagement AS prompted
LEFT JOIN roster_history AS held
    ON held.student_id = prompted.student_id
    AND coalesce(valid_from, '-infinity') <= window_start_ts
    AND coalesce(valid_to, 'infinity') > window_start_ts
GROUP BY ALL
