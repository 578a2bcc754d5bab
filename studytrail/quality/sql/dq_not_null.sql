WITH required AS (
    SELECT table_name, unnest(names) AS column_name
    FROM (VALUES
        ('crm_students', ['student_id']),
        ('bq_messages', ['student_id', 'activity_id', 'message_ts']),
        ('bq_video_events', ['student_id', 'activity_id', 'event_ts', 'event_type']),
        ('bq_assessment_events', ['student_id', 'activity_id', 'event_ts', 'event_type'])
    ) AS sources (table_name, names)
),
cells AS (
    SELECT required.*, source_rows.table_name AS is_row, happened_at,
        CASE column_name
            WHEN 'student_id' THEN student_id
            WHEN 'activity_id' THEN activity_id
            WHEN 'event_type' THEN event_type
            ELSE time_text
        END AS value
    FROM required
    LEFT JOIN (
        SELECT * FROM log_rows
        UNION ALL BY NAME
        SELECT 'crm_students' AS table_name, student_id FROM crm_students
    ) AS source_rows USING (table_name)
)
SELECT table_name, column_name, count(is_row) AS row_count,
    count(is_row) - count(value) AS null_rows,
    count(value) FILTER (regexp_full_match(value, ' *')) AS blank_rows,
    count(value) FILTER (suffix(column_name, '_ts') AND happened_at IS NULL) AS unreadable_rows
FROM cells
GROUP BY table_name, column_name
