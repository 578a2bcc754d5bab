SELECT student_id,
    count(*) FILTER (video_max_progress >= 80) AS activities_video_80_plus,
    count(*) FILTER (quiz_is_completed = 1) AS activities_quiz_completed,
    count(*) FILTER (project_is_completed = 1) AS activities_project_submitted
FROM gold_activity_engagement
GROUP BY ALL
