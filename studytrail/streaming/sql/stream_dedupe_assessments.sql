SELECT DISTINCT ON (student_id, happened_at, assessment_type, event_type)
    student_id, happened_at AS event_ts, assessment_type, event_type, score, max_score,
    count(*) OVER event AS copies, min(loaded_at) OVER event AS first_loaded_at
FROM log_rows
WHERE table_name = 'bq_assessment_events' AND student_id IS NOT NULL AND happened_at IS NOT NULL
WINDOW event AS (PARTITION BY student_id, happened_at, assessment_type, event_type)
ORDER BY score DESC NULLS LAST, max_score DESC NULLS LAST
