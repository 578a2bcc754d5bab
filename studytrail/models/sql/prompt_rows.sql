-- The messages that can open an activity window.
SELECT student_id, activity_id, happened_at, payload
FROM log_rows
WHERE direction = 'outbound'
    AND message_type IN ('video_link', 'quiz_start_prompt', 'project_prompt')
