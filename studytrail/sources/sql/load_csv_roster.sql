SELECT path,
    record['student_id'] AS student_id,
    record['school_id'] AS school_id,
    try_cast(regexp_extract(record['grade'], '^[+-]?\d+$') AS BIGINT) AS grade,
    record['city'] AS city,
    record['parent_phone'] AS parent_phone,
    record['gender'] AS gender
FROM loaded_records
WHERE table_name = 'crm_students'
