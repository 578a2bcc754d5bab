SELECT activity_id, assessment_type, count(*) AS students_scored,
    count(gain) AS students_rescored,
    count(*) FILTER (gain > 0) AS students_improved,
    avg(gain) AS mean_gain
FROM (
    SELECT activity_id, assessment_type,
        CASE WHEN count(*) > 1 THEN
            arg_max(100 * score / max_score, event_ts) - arg_min(100 * score / max_score, event_ts)
        END AS gain
    FROM silver_assessment_events
    WHERE event_type = 'scored' AND assessment_type IN ('quiz', 'project')
        AND activity_id IS NOT NULL
        AND isfinite(max_score) AND max_score > 0 AND score BETWEEN 0 AND max_score
    GROUP BY student_id, activity_id, assessment_type
)
GROUP BY ALL
