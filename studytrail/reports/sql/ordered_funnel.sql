WITH steps AS (
    SELECT student_id, activity_id,
        list(event_ts) FILTER (table_name = 'bq_video_events' AND event_type = 'video_started')
            AS starts,
        list(event_ts) FILTER (table_name = 'bq_video_events' AND event_type = 'video_completed')
            AS ends,
        list(event_ts) FILTER (assessment_type = 'quiz' AND event_type = 'completed') AS quizzes,
        list(event_ts) FILTER (assessment_type = 'project' AND event_type = 'completed') AS projects
    FROM placed_events
    GROUP BY ALL
),
chains AS (
    SELECT student_id, activity_id,
        list_min(starts) AS step_1,
        list_min([moment FOR moment IN ends IF moment >= step_1]) AS step_2,
        list_min([moment FOR moment IN quizzes IF moment >= step_2]) AS step_3,
        list_min([moment FOR moment IN projects IF moment >= step_3]) AS step_4
    FROM steps
)
SELECT activity_id, count(*) AS prompted,
    count(step_1) AS video_started, count(step_2) AS video_completed,
    count(step_3) AS quiz_completed, count(step_4) AS project_completed
FROM first_prompts
LEFT JOIN chains USING (student_id, activity_id)
WHERE student_id IS NOT NULL AND activity_id IS NOT NULL AND first_prompt_ts IS NOT NULL
GROUP BY ALL
