WITH cells AS (
    SELECT table_name, column_name, path, record[column_name] AS value
    FROM (SELECT DISTINCT table_name, unnest(header) AS column_name FROM loaded_files)
    LEFT JOIN loaded_records USING (table_name)
    WHERE table_name NOT IN ('crm_students', 'bq_messages', 'bq_video_events', 'bq_assessment_events')
), typed AS (
    SELECT table_name, column_name,
        CASE
            WHEN count(path) = 0 THEN 'string'
            WHEN count(value) = 0 THEN 'double'
            WHEN count(value) = count(try_cast(regexp_extract(value, '^[+-]?\d+$') AS BIGINT))
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            ELSE 'string'
        END AS column_type
    FROM cells
    GROUP BY ALL
)
SELECT table_name, column_name, column_type, count(path) AS row_count,
    count(path) - count(value) AS null_count,
    count(DISTINCT whole) + count(DISTINCT fraction) + count(DISTINCT words) AS distinct_count,
    min(coalesce(whole::DOUBLE, fraction)) AS min_number,
    max(coalesce(whole::DOUBLE, fraction)) AS max_number,
    min(words) AS min_text, max(words) AS max_text
FROM (
    SELECT *,
        if(column_type = 'bigint', try_cast(value AS BIGINT), NULL) AS whole,
        if(column_type = 'double', try_cast(value AS DOUBLE), NULL) AS fraction,
        if(column_type = 'string', value, NULL) AS words
    FROM cells JOIN typed USING (table_name, column_name)
)
GROUP BY ALL
