SELECT path,
    nullif(regexp_extract(path, '^[^/]+/([^/]+)\.csv$', 1), '') AS table_name,
    CASE
        WHEN rows_loaded IS NOT NULL THEN 'loaded'
        WHEN regexp_full_match(path, '[^/]+/[^/]+\.csv') THEN 'failed'
        ELSE 'skipped'
    END AS status,
    coalesce(rows_loaded, 0) AS rows_loaded
FROM landing_files
LEFT JOIN loaded_files USING (path)
