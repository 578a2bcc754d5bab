WITH changes AS (
    SELECT *, if(is_deleted, NULL, [school_id, grade::TEXT, city, parent_phone, gender]) AS state
    FROM roster_states
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY student_id ORDER BY updated_at NULLS FIRST)
),
periods AS (
    SELECT *, updated_at AS valid_from,
        lead(updated_at) OVER (PARTITION BY student_id ORDER BY updated_at NULLS FIRST) AS valid_to
    FROM changes
)
SELECT student_id,
    (rank() OVER (PARTITION BY student_id ORDER BY valid_from NULLS FIRST))::INT AS version,
    school_id, grade, city, parent_phone, gender, valid_from, valid_to,
    valid_to IS NULL AS is_current
FROM periods
WHERE NOT is_deleted
