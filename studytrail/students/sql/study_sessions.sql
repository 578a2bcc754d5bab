SELECT student_id, session_number, min(action_ts) AS start_ts, max(action_ts) AS end_ts,
    count(*) FILTER (source = 'message') AS message_actions,
    count(*) FILTER (source = 'video') AS video_actions,
    count(*) FILTER (source = 'assessment') AS assessment_actions
FROM (
    SELECT *,
        1 + count(*) FILTER (pause > INTERVAL 30 MINUTE)
            OVER (PARTITION BY student_id ORDER BY action_ts) AS session_number
    FROM (
        SELECT *,
            action_ts - lag(action_ts) OVER (PARTITION BY student_id ORDER BY action_ts) AS pause
        FROM student_actions
    )
)
GROUP BY ALL
