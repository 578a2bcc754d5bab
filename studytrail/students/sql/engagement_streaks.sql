WITH streaks AS (
    SELECT student_id, streak_start, count(*) AS length,
        max(week) = (SELECT max(week) FROM active_weeks) AS is_current
    FROM (
        SELECT *, max(week) FILTER (week - 7 IS DISTINCT FROM week_before)
            OVER (PARTITION BY student_id ORDER BY week) AS streak_start
        FROM (
            SELECT *, lag(week) OVER (PARTITION BY student_id ORDER BY week) AS week_before
            FROM active_weeks
        )
    )
    GROUP BY student_id, streak_start
)
SELECT student_id, sum(length)::BIGINT AS active_weeks, max(length) AS longest_streak,
    first(streak_start ORDER BY length DESC, streak_start) AS longest_streak_start,
    max(if(is_current, length, 0)) AS current_streak
FROM streaks
GROUP BY student_id
