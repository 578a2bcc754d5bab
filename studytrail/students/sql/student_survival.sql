WITH lives AS (
    SELECT (max(week) - min(week)) // 7 AS weeks,
        max(max(week)) OVER () - max(week) >= 28 AS has_left, any_value(grade) AS grade
    FROM active_weeks
    LEFT JOIN roster_rows USING (student_id)
    GROUP BY student_id
)
SELECT *, product(1 - students_left / students_at_risk)
    OVER (PARTITION BY grade ORDER BY week_offset) AS survival
FROM (
    SELECT grade, week_offset::INT AS week_offset, count(*) AS students_at_risk,
        count(*) FILTER (has_left AND weeks = week_offset) AS students_left
    FROM (SELECT *, unnest(generate_series(0, weeks)) AS week_offset FROM lives)
    GROUP BY ALL
)
