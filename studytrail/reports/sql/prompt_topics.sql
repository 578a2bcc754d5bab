-- Each prompt with the topic that its payload names, if any.
SELECT activity_id, payload,
    CASE
        WHEN json_type(document, 'topic') = 'VARCHAR' THEN document ->> 'topic'
        WHEN json_type(document, 'subject') = 'VARCHAR' THEN document ->> 'subject'
    END AS named_topic
FROM (SELECT *, try_cast(payload AS JSON) AS document FROM prompt_rows)
