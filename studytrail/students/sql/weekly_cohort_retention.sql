WITH expected AS (
    SELECT student_id, cohort_week,
        unnest(generate_series(0, (last_week - cohort_week) // 7))::INT AS week_offset
    FROM (
        SELECT student_id, min(week) AS cohort_week, max(max(week)) OVER () AS last_week
        FROM active_weeks
        GROUP BY student_id
    )
)
SELECT cohort_week, week_offset, count(*) AS cohort_size, count(week) AS active_students,
    count(week) / count(*) AS retention
FROM expected
LEFT JOIN active_weeks AS active
    ON active.student_id = expected.student_id AND week = cohort_week + 7 * week_offset
GROUP BY ALL
