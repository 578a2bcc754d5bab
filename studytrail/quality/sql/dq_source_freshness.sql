SELECT *,
    epoch(max(latest_loaded_at) OVER () - latest_loaded_at) / 3600 AS age_hours,
    CASE WHEN age_hours <= 12 THEN 'pass' WHEN age_hours <= 24 THEN 'warn' ELSE 'error' END
        AS status
FROM (
    SELECT table_name, max(loaded_at) AS latest_loaded_at,
        max(happened_at) FILTER (happened_at <= loaded_at) AS latest_event_ts
    FROM unnest(['bq_messages', 'bq_video_events', 'bq_assessment_events']) AS logs (table_name)
    LEFT JOIN log_rows USING (table_name)
    GROUP BY ALL
)
