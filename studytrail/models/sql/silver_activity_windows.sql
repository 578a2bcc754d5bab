SELECT student_id, activity_id, first_prompt_ts AS window_start_ts,
    coalesce(lead(first_prompt_ts) OVER in_time, first_prompt_ts + INTERVAL 7 DAY) AS window_end_ts
FROM first_prompts
WINDOW in_time AS (
    PARTITION BY student_id ORDER BY first_prompt_ts NULLS LAST, activity_id NULLS LAST
)
