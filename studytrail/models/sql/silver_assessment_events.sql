SELECT DISTINCT ON (student_id, event_ts, assessment_type, event_type)
    student_id, activity_id, event_ts, assessment_type, event_type, score, max_score
FROM placed_events
WHERE table_name = 'bq_assessment_events'
ORDER BY score DESC NULLS LAST, max_score DESC NULLS LAST
