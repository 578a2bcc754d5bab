WITH states AS (
    SELECT *
    FROM assessment_by_type
    LEFT JOIN assessment_latest_scores USING (student_id, activity_id, assessment_type)
)
PIVOT states ON assessment_type IN ('quiz', 'project')
USING first(started_ts) AS started_ts, first(completed_ts) AS completed_ts,
    first(is_started) AS is_started, first(is_completed) AS is_completed,
    first(score) AS score, first(max_score) AS max_score
GROUP BY student_id, activity_id
