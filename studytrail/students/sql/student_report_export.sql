SELECT student_id, school_id, grade, count(activity_id) AS activity_count,
    coalesce(list(
        struct_pack(activity_id, video_max_progress, quiz_is_completed, project_is_completed)
        ORDER BY first_outbound_ts NULLS LAST, activity_id
    ) FILTER (activity_id IS NOT NULL), []) AS activities
FROM roster_rows
LEFT JOIN gold_activity_engagement USING (student_id)
GROUP BY student_id, school_id, grade
