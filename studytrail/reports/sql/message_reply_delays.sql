WITH delays AS (
    SELECT activity_id, direction,
        CASE WHEN lead(direction) OVER in_order = 'inbound'
            THEN epoch(lead(happened_at) OVER in_order - happened_at) END AS delay
    FROM (SELECT DISTINCT student_id, activity_id, happened_at, direction FROM log_rows)
    WHERE COLUMNS(*) IS NOT NULL AND direction IN ('outbound', 'inbound')
    WINDOW in_order AS (PARTITION BY student_id, activity_id ORDER BY happened_at, direction DESC)
)
SELECT activity_id, count(*) AS outbound_messages, count(delay) AS answered_messages,
    count(delay) / count(*) AS reply_rate, median(delay) AS median_delay_seconds
FROM delays
WHERE direction = 'outbound'
GROUP BY ALL
