SELECT student_id, activity_id, assessment_type,
    min(event_ts) FILTER (event_type = 'started') AS started_ts,
    max(event_ts) FILTER (event_type = 'completed') AS completed_ts,
    max(event_ts) FILTER (event_type = 'scored') AS latest_scored_ts,
    (started_ts IS NOT NULL)::INT AS is_started,
    (completed_ts IS NOT NULL)::INT AS is_completed
FROM silver_assessment_events
GROUP BY student_id, activity_id, assessment_type
