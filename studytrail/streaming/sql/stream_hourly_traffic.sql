SELECT table_name, date_trunc('hour', happened_at) AS hour_start, count(*) AS row_count,
    count(DISTINCT student_id) AS student_count,
    count(*) FILTER (loaded_at > happened_at + INTERVAL 24 HOUR) AS late_rows
FROM log_rows
GROUP BY ALL
