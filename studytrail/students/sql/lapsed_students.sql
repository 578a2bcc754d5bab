WITH clock AS (SELECT max(loaded_at) AS latest FROM log_rows)
SELECT student_id, school_id, parent_phone, last_action_ts, count(*) AS activities_missed
FROM roster_rows
JOIN first_prompts USING (student_id)
LEFT JOIN (SELECT student_id, max(action_ts) AS last_action_ts FROM student_actions GROUP BY ALL)
    USING (student_id)
JOIN clock ON first_prompt_ts <= latest
WHERE activity_id IS NOT NULL
    AND coalesce(last_action_ts < least(first_prompt_ts, latest - INTERVAL 14 DAY), true)
GROUP BY ALL
