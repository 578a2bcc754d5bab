-- The category values that the models know.
SELECT table_name, column_name, unnest(known) AS value
FROM (VALUES
    ('bq_messages', 'direction', ['outbound', 'inbound']),
    ('bq_messages', 'message_type',
        ['video_link', 'quiz_start_prompt', 'project_prompt', 'help', 'text']),
    ('bq_video_events', 'event_type', ['video_started', 'video_progress', 'video_completed']),
    ('bq_assessment_events', 'assessment_type', ['quiz', 'project']),
    ('bq_assessment_events', 'event_type', ['started', 'completed', 'scored'])
) AS categories (table_name, column_name, known)
