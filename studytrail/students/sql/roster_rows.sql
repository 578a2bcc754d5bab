-- Each student's first roster row, by its columns from left to right.
SELECT DISTINCT ON (student_id) *
FROM crm_students
WHERE student_id IS NOT NULL
ORDER BY ALL NULLS LAST
