WITH ids AS (
    SELECT student_id, is_on_roster,
        translate(trim(student_id, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            AS tidy_id
    FROM (
        SELECT student_id, true AS is_on_roster FROM crm_students
        UNION
        SELECT student_id, false FROM log_rows
    )
)
SELECT table_name, student_id, count(*) AS row_count,
    bool_or((tidy_id IN (SELECT tidy_id FROM ids WHERE is_on_roster)) IS TRUE) AS near_match
FROM log_rows
JOIN ids USING (student_id)
ANTI JOIN crm_students USING (student_id)
GROUP BY table_name, student_id
