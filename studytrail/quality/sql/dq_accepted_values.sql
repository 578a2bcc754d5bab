SELECT table_name, column_name, value AS bad_value, count(*) AS row_count,
    min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (
    SELECT * FROM log_rows
    UNPIVOT (value FOR column_name IN (direction, message_type, assessment_type, event_type))
)
ANTI JOIN accepted_values USING (table_name, column_name, value)
GROUP BY ALL
