SELECT student_id, activity_id, assessment_type, completed_ts,
    floor(epoch((SELECT max(loaded_at) FROM bq_assessment_events) - completed_ts) / 86400)::BIGINT
        AS days_waiting,
    scored_ts IS NOT NULL AS is_retake
FROM (
    SELECT student_id, activity_id, assessment_type,
        max(happened_at) FILTER (event_type = 'completed') AS completed_ts,
        max(happened_at) FILTER (event_type = 'scored') AS scored_ts
    FROM log_rows
    WHERE student_id IS NOT NULL AND activity_id IS NOT NULL
        AND assessment_type IN ('quiz', 'project')
    GROUP BY ALL
)
WHERE coalesce(scored_ts < completed_ts, true) AND days_waiting >= 3
