WITH typed AS (
    SELECT path, table_name, column_name,
        CASE
            WHEN count(value) = 0 THEN 'empty'
            WHEN count(value) = count(try_cast(regexp_extract(value, '^[+-]?\d+$') AS BIGINT))
                THEN 'bigint'
            WHEN bool_and(regexp_full_match(value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'))
                THEN 'double'
            ELSE 'string'
        END AS inferred_type
    FROM (
        SELECT path, table_name, unnest(header) AS column_name, NULL AS value FROM loaded_files
        UNION ALL
        SELECT path, table_name, unnest(map_keys(record)), unnest(map_values(record))
        FROM loaded_records
    )
    GROUP BY ALL
)
SELECT table_name, column_name, inferred_type, count(*) AS file_count,
    (SELECT count(*) FROM loaded_files WHERE table_name = typed.table_name) AS table_files
FROM typed
GROUP BY table_name, column_name, inferred_type
