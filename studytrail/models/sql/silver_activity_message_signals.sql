SELECT student_id, activity_id,
    count(*) AS total_messages,
    count(*) FILTER (direction = 'outbound') AS outbound_message_count,
    count(*) FILTER (direction = 'inbound') AS inbound_message_count,
    (outbound_message_count > 0)::INT AS is_reached,
    (inbound_message_count > 0)::INT AS has_any_inbound,
    min(happened_at) FILTER (direction = 'outbound') AS first_outbound_ts,
    min(happened_at) AS first_message_ts,
    max(happened_at) AS last_message_ts,
    count(*) FILTER (message_type = 'video_link') AS video_link_count,
    count(*) FILTER (message_type = 'quiz_start_prompt') AS quiz_prompt_count,
    count(*) FILTER (message_type = 'project_prompt') AS project_prompt_count,
    count(*) FILTER (message_type = 'help') AS help_message_count,
    count(*) FILTER (message_type = 'text') AS text_message_count
FROM log_rows
WHERE table_name = 'bq_messages'
GROUP BY student_id, activity_id
