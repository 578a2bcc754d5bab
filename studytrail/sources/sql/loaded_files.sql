-- The files that have a header and no record longer than it.
SELECT path, table_name, arg_min(fields, record_number) AS header, count(*) - 1 AS rows_loaded
FROM csv_records
GROUP BY path, table_name
HAVING max(len(fields)) = len(arg_min(fields, record_number))
