SELECT student_id, activity_id, assessment_type, max(event_ts) AS scored_ts,
    last(score ORDER BY event_ts) AS score, last(max_score ORDER BY event_ts) AS max_score,
    count(*) AS times_scored
FROM silver_assessment_events
WHERE event_type = 'scored'
GROUP BY student_id, activity_id, assessment_type
