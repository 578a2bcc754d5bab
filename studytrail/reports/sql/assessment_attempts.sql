SELECT activity_id, assessment_type, count(*) AS attempts,
    count(*) - count(seconds) AS unfinished_attempts,
    count(seconds) / count(*) AS completion_rate,
    quantile_cont(seconds, 0.1) AS p10_seconds, quantile_cont(seconds, 0.5) AS median_seconds
FROM (
    SELECT *, CASE WHEN lead(event_type) OVER in_order = 'completed'
        THEN date_diff('microsecond', event_ts, lead(event_ts) OVER in_order) / 1e6 END AS seconds
    FROM silver_assessment_events
    WHERE activity_id IS NOT NULL AND assessment_type IN ('quiz', 'project')
        AND event_type IN ('started', 'completed')
    WINDOW in_order AS (
        PARTITION BY student_id, activity_id, assessment_type ORDER BY event_ts, event_type DESC)
)
WHERE event_type = 'started'
GROUP BY ALL
