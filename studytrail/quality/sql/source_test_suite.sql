WITH tests AS (
    SELECT test_name, unnest(sources) AS table_name, 0 AS failures
    FROM (VALUES
        ('not_null', ['crm_students', 'bq_messages', 'bq_video_events', 'bq_assessment_events']),
        ('unique', ['crm_students', 'bq_messages', 'bq_video_events', 'bq_assessment_events']),
        ('accepted_values', ['bq_messages', 'bq_video_events', 'bq_assessment_events']),
        ('relationships', ['bq_messages', 'bq_video_events', 'bq_assessment_events']),
        ('range', ['bq_video_events', 'bq_assessment_events'])
    ) AS suite (test_name, sources)
    UNION ALL SELECT 'not_null', table_name, null_rows FROM dq_not_null
    UNION ALL SELECT 'unique', table_name, repeated_keys FROM dq_unique_keys
    UNION ALL SELECT 'accepted_values', table_name, row_count FROM dq_accepted_values
    UNION ALL SELECT 'relationships', table_name, row_count FROM dq_orphan_students
    UNION ALL SELECT 'range', table_name, 1 FROM dq_value_ranges
)
SELECT test_name, table_name, sum(failures)::BIGINT AS failures,
    if(sum(failures) = 0, 'pass', 'fail') AS status
FROM tests
GROUP BY test_name, table_name
