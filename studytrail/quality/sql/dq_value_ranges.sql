SELECT 'bq_video_events' AS table_name, 'progress_range' AS rule, student_id, activity_id, event_ts,
    progress_percent AS bad_value, if(progress_percent < 0, 0, 100)::DOUBLE AS limit_value
FROM bq_video_events
WHERE progress_percent NOT BETWEEN 0 AND 100
UNION ALL
SELECT 'bq_assessment_events', 'score_above_max', student_id, activity_id, event_ts,
    score, max_score
FROM bq_assessment_events
WHERE score > max_score
