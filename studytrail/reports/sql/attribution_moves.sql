SELECT table_name, raw_activity_id, activity_id, count(*) AS row_count,
    count(DISTINCT student_id) AS student_count
FROM placed_events
WHERE raw_activity_id IS DISTINCT FROM activity_id
GROUP BY ALL
