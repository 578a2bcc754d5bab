SELECT path,
    record['student_id'] AS student_id,
    record['activity_id'] AS activity_id,
    record['message_ts'] AS message_ts,
    record['direction'] AS direction,
    record['message_type'] AS message_type,
    record['payload'] AS payload
FROM loaded_records
WHERE table_name = 'bq_messages'
