SELECT table_name, date_trunc('week', loaded_at)::DATE AS load_week, count(*) AS rows_appended,
    (sum(count(*)) OVER (PARTITION BY table_name ORDER BY load_week))::BIGINT AS total_rows
FROM log_rows
GROUP BY table_name, load_week
