SELECT table_name, loaded_at::DATE AS load_date, count(*) AS row_count,
    count(*) FILTER (delay IS NULL) AS no_time_rows,
    count(*) FILTER (delay < 0) AS future_rows,
    count(*) FILTER (delay BETWEEN 0 AND 3600) AS within_hour_rows,
    count(*) FILTER (delay > 3600 AND delay <= 86400) AS within_day_rows,
    count(*) FILTER (delay > 86400) AS late_rows
FROM (SELECT *, epoch(loaded_at - happened_at) AS delay FROM log_rows)
GROUP BY ALL
