WITH RECURSIVE held AS (
    SELECT DISTINCT student_id, nullif(regexp_replace(parent_phone, '[^0-9]', '', 'g'), '') AS phone
    FROM (SELECT * FROM crm_students UNION ALL BY NAME SELECT * FROM crm_student_updates)
    WHERE student_id IS NOT NULL
),
family_phones AS (SELECT * FROM held QUALIFY count(*) OVER (PARTITION BY phone) <= 10),
relatives (student_id, relative_id) AS (
    SELECT student_id, student_id FROM held
    UNION
    SELECT relatives.student_id, other.student_id
    FROM relatives
    JOIN family_phones AS own ON own.student_id = relatives.relative_id
    JOIN family_phones AS other USING (phone)
)
SELECT student_id, min(relative_id) AS household_id, count(*) AS household_size
FROM relatives
GROUP BY ALL
