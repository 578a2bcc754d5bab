-- Every log row with its first fault, or 'ok'.
SELECT *,
    CASE
        WHEN student_id IS NULL OR activity_id IS NULL THEN 'null_key'
        WHEN happened_at IS NULL THEN 'bad_time'
        WHEN if(table_name = 'bq_video_events', 1, 2) > (
            SELECT count(*)
            FROM accepted_values AS known
            WHERE known.table_name = log_rows.table_name AND value = CASE column_name
                WHEN 'direction' THEN direction
                WHEN 'message_type' THEN message_type
                WHEN 'assessment_type' THEN assessment_type
                ELSE event_type
            END
        ) THEN 'bad_value'
        WHEN progress_percent NOT BETWEEN 0 AND 100 OR score > max_score THEN 'out_of_range'
        WHEN (student_id IN (SELECT student_id FROM crm_students)) IS NOT TRUE
            THEN 'unknown_student'
        ELSE 'ok'
    END AS verdict
FROM log_rows
