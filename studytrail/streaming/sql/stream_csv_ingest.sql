SELECT path,
    record['student_id'] AS student_id,
    record['activity_id'] AS activity_id,
    record['event_ts'] AS event_ts,
    record['event_type'] AS event_type,
    try_cast(
        regexp_extract(record['progress_percent'], '^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$')
        AS DOUBLE
    ) AS progress_percent
FROM loaded_records
WHERE table_name = 'bq_video_events'
