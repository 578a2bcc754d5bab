WITH covered AS (
    SELECT student_id, min(window_start_ts) AS first_start, max(window_end_ts) AS last_end
    FROM silver_activity_windows
    GROUP BY ALL
),
outcomes AS (
    SELECT table_name, student_id,
        CASE
            WHEN student_id IS NULL THEN 'no_student'
            WHEN happened_at IS NULL THEN 'no_time'
            WHEN first_start IS NULL THEN 'no_window'
            WHEN happened_at < first_start THEN 'before_first'
            WHEN happened_at >= last_end THEN 'after_last'
        END AS outcome
    FROM log_rows
    LEFT JOIN covered USING (student_id)
    WHERE table_name <> 'bq_messages'
    UNION ALL
    SELECT table_name, student_id,
        if(raw_activity_id IS DISTINCT FROM activity_id, 'moved', 'same_activity')
    FROM placed_events
)
SELECT table_name, outcome, count(*) AS row_count, count(DISTINCT student_id) AS student_count
FROM outcomes
WHERE outcome IS NOT NULL
GROUP BY ALL
