-- The topic that most of an activity's prompts name.
SELECT DISTINCT ON (activity_id) activity_id, named_topic AS topic
FROM prompt_topics
WHERE named_topic IS NOT NULL
GROUP BY activity_id, named_topic
ORDER BY count(*) DESC, named_topic
