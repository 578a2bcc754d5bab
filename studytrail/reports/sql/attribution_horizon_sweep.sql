WITH settings AS (
    SELECT horizon_days, unnest(['last', 'all']) AS scope
    FROM unnest([1, 3, 7, 14, 28]) AS horizons (horizon_days)
),
spans AS (
    SELECT *, first_prompt_ts + to_days(horizon_days) AS horizon,
        lead(first_prompt_ts) OVER (
            PARTITION BY horizon_days, scope, student_id
            ORDER BY first_prompt_ts NULLS LAST, activity_id NULLS LAST
        ) AS next_start
    FROM (
        SELECT *, unnest((SELECT list(settings) FROM settings), recursive := true)
        FROM first_prompts
    )
),
placed AS (
    SELECT horizon_days, scope, spans.activity_id, log_rows.* EXCLUDE (activity_id)
    FROM log_rows
    JOIN spans USING (student_id)
    WHERE happened_at >= first_prompt_ts AND happened_at < coalesce(next_start, horizon)
        AND (scope = 'last' OR happened_at < horizon)
)
SELECT horizon_days, scope,
    count(DISTINCT (student_id, happened_at, event_type, coalesce(progress_percent, -1)))
        FILTER (table_name = 'bq_video_events') AS video_events,
    count(DISTINCT (student_id, happened_at, assessment_type, event_type))
        FILTER (table_name = 'bq_assessment_events') AS assessment_events,
    count(DISTINCT (student_id, activity_id))
        FILTER (activity_id IS NOT NULL AND progress_percent > 0) AS pairs_watched,
    count(DISTINCT (student_id, activity_id))
        FILTER (activity_id IS NOT NULL AND assessment_type = 'quiz' AND event_type = 'completed')
        AS pairs_quiz_completed
FROM settings
LEFT JOIN placed USING (horizon_days, scope)
GROUP BY horizon_days, scope
