SELECT student_id, activity_id, prompted_ts, due_ts
FROM (
    SELECT *, first_prompt_ts AS prompted_ts, first_prompt_ts + INTERVAL 48 HOUR AS due_ts
    FROM first_prompts
    WHERE COLUMNS(*) IS NOT NULL
) AS waiting
WHERE due_ts <= (SELECT max(loaded_at) FROM log_rows) AND NOT EXISTS (
    SELECT * FROM student_actions
    WHERE student_id = waiting.student_id AND action_ts >= prompted_ts AND action_ts < due_ts
)
