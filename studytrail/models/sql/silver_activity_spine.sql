SELECT DISTINCT student_id, activity_id FROM log_rows
