SELECT request.student_id, request.activity_id, request.happened_at AS asked_ts,
    min(answer.happened_at) AS answered_ts
FROM (SELECT * FROM log_rows WHERE direction = 'inbound' AND message_type = 'help') AS request
LEFT JOIN (SELECT * FROM log_rows WHERE direction = 'outbound' AND message_type = 'text') AS answer
    ON answer.student_id = request.student_id AND answer.happened_at > request.happened_at
WHERE request.student_id IS NOT NULL AND request.happened_at IS NOT NULL
GROUP BY ALL
HAVING answered_ts IS NULL OR answered_ts > asked_ts + INTERVAL 24 HOUR
