-- Each student's base row, whose time is null, and the update that decides each later moment.
SELECT DISTINCT ON (student_id, updated_at) *
FROM (
    SELECT *, false AS is_deleted FROM roster_rows
    UNION ALL BY NAME
    SELECT * FROM crm_student_updates WHERE student_id IS NOT NULL
)
ORDER BY update_id DESC
