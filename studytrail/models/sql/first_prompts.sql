SELECT student_id, activity_id, min(happened_at) AS first_prompt_ts
FROM prompt_rows
GROUP BY ALL
