SELECT activity_id,
    count(*) FILTER (is_reached = 1) AS students_reached,
    count(*) FILTER (video_max_progress > 0) AS students_watched_video,
    count(*) FILTER (quiz_is_completed = 1) AS students_quiz_attempted,
    count(*) FILTER (quiz_is_completed = 1) AS students_quiz_completed,
    count(*) FILTER (project_is_completed = 1) AS students_project_submitted
FROM gold_activity_engagement
GROUP BY ALL
