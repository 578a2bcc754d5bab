SELECT table_name, student_id, count(*) AS repeated_keys, sum(copies - 1)::BIGINT AS surplus_rows,
    count(*) FILTER (variants > 1) AS conflicting_keys
FROM (
    SELECT 'crm_students' AS table_name, student_id, count(*) AS copies,
        count(DISTINCT (school_id, grade, city, parent_phone, gender)) AS variants
    FROM crm_students
    GROUP BY student_id
    UNION ALL
    SELECT 'bq_messages', student_id, count(*), count(DISTINCT [payload])
    FROM bq_messages
    WHERE COLUMNS(['activity_id', 'message_ts', 'direction', 'message_type']) IS NOT NULL
    GROUP BY student_id, activity_id, message_ts, direction, message_type
    UNION ALL
    SELECT 'bq_video_events', student_id, count(*), count(DISTINCT [activity_id])
    FROM bq_video_events
    WHERE COLUMNS(['event_ts', 'event_type', 'progress_percent']) IS NOT NULL
    GROUP BY student_id, event_ts, event_type, progress_percent
    UNION ALL
    SELECT 'bq_assessment_events', student_id, count(*),
        count(DISTINCT (activity_id, score, max_score))
    FROM bq_assessment_events
    WHERE COLUMNS(['event_ts', 'assessment_type', 'event_type']) IS NOT NULL
    GROUP BY student_id, event_ts, assessment_type, event_type
)
WHERE student_id IS NOT NULL AND copies > 1
GROUP BY table_name, student_id
