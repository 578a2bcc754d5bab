WITH daily AS (
    SELECT table_name, loaded_at::DATE AS load_date, count(*) AS row_count
    FROM log_rows
    GROUP BY ALL
),
calendar AS (
    SELECT table_name,
        unnest(generate_series(
            min(load_date), (SELECT max(load_date) FROM daily), INTERVAL 1 DAY
        ))::DATE AS load_date
    FROM daily
    GROUP BY table_name
)
SELECT *,
    CASE
        WHEN usual_rows IS NULL THEN 'unknown'
        WHEN row_count < usual_rows / 2 THEN 'low'
        WHEN row_count > usual_rows * 2 THEN 'high'
        ELSE 'normal'
    END AS status
FROM (
    SELECT *,
        median(row_count) OVER (
            PARTITION BY table_name, isodow(load_date) ORDER BY load_date
            ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING
        ) AS usual_rows
    FROM (
        SELECT table_name, load_date, coalesce(row_count, 0) AS row_count
        FROM calendar
        NATURAL LEFT JOIN daily
    )
)
