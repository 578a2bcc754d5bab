-- The event rows that lie in a window of their student, repeats included.
SELECT event.* RENAME (activity_id AS raw_activity_id, happened_at AS event_ts),
    span.activity_id, span.window_start_ts
FROM log_rows AS event
ASOF JOIN (SELECT * FROM silver_activity_windows WHERE window_start_ts < window_end_ts) AS span
    ON event.student_id = span.student_id AND event.happened_at >= span.window_start_ts
WHERE event.table_name <> 'bq_messages' AND event.happened_at < span.window_end_ts
