SELECT *
FROM (SELECT student_id FROM crm_students WHERE grade = 7)
NATURAL LEFT JOIN student_totals
