SELECT topic, count(*) AS activities,
    sum(students_reached)::BIGINT AS pairs_reached,
    sum(students_watched_video)::BIGINT AS pairs_watched,
    sum(students_quiz_completed)::BIGINT AS pairs_quiz_completed,
    sum(students_project_submitted)::BIGINT AS pairs_project_submitted,
    pairs_watched / nullif(pairs_reached, 0) AS cr_reached_to_video
FROM funnel_counts
LEFT JOIN activity_topics USING (activity_id)
WHERE activity_id IS NOT NULL
GROUP BY topic
