SELECT level, group_value, count(DISTINCT student_id) AS students,
    count(*) FILTER (is_reached = 1) AS pairs_reached,
    count(*) FILTER (video_max_progress > 0) AS pairs_watched,
    count(*) FILTER (quiz_is_completed = 1) AS pairs_quiz_completed,
    count(*) FILTER (project_is_completed = 1) AS pairs_project_submitted,
    pairs_watched / nullif(pairs_reached, 0) AS cr_reached_to_video
FROM (
    SELECT *,
        unnest(['city', 'school_id', 'grade', 'gender', 'total']) AS level,
        unnest([city, school_id, grade::TEXT, gender, NULL]) AS group_value
    FROM gold_activity_engagement
    LEFT JOIN roster_rows USING (student_id)
    WHERE student_id IS NOT NULL AND activity_id IS NOT NULL
)
GROUP BY level, group_value
