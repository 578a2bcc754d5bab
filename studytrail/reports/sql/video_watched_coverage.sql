SELECT *, video_max_progress >= 80 AND percent_played < 80 AS is_skimmed
FROM (
    SELECT student_id, activity_id, max(progress_percent) AS video_max_progress,
        len(list_distinct(flatten(list(if(step <= 35, hundredths, [])))))::INT AS percent_played,
        count(*) FILTER (WHERE step > 35) AS skips
    FROM (
        SELECT *,
            CASE WHEN 0 <= previous_progress AND previous_progress < progress_percent
                AND progress_percent <= 100 THEN progress_percent - previous_progress END AS step,
            [n FOR n IN range(100) IF previous_progress <= n + 0.5 AND n + 0.5 < progress_percent]
                AS hundredths
        FROM video_progress_sessions
        WHERE activity_id IS NOT NULL AND progress_percent IS NOT NULL
    )
    GROUP BY ALL
)
