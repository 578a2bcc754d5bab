SELECT student_id, school_id, grade, city, parent_phone, gender, updated_at
FROM (SELECT DISTINCT ON (student_id) * FROM roster_states ORDER BY updated_at DESC NULLS LAST)
WHERE NOT is_deleted
