WITH active AS (
    SELECT DISTINCT student_id, action_ts::DATE AS day,
        min(action_ts::DATE) OVER (PARTITION BY student_id) AS first_day
    FROM student_actions
)
SELECT action_date,
    count(DISTINCT student_id) FILTER (day = action_date) AS active_1d,
    count(DISTINCT student_id) FILTER (day > action_date - 7) AS active_7d,
    count(DISTINCT student_id) AS active_28d,
    count(DISTINCT student_id) FILTER (first_day = action_date) AS new_students
FROM (SELECT DISTINCT day AS action_date FROM active)
JOIN active ON day BETWEEN action_date - 27 AND action_date
GROUP BY action_date
