SELECT activity_id, topic, count(*) AS prompts,
    count(*) - count(payload) AS without_payload,
    count(payload) - count(named_topic) AS without_topic,
    count(*) FILTER (named_topic <> topic) AS off_topic
FROM prompt_topics
LEFT JOIN activity_topics USING (activity_id)
WHERE activity_id IS NOT NULL
GROUP BY activity_id, topic
