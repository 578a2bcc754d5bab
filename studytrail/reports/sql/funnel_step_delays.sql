SELECT activity_id, step, count(*) AS pairs,
    quantile_cont(epoch(moment - window_start_ts), 0.5) AS median_seconds,
    quantile_cont(epoch(moment - window_start_ts), 0.9) AS p90_seconds
FROM (
    SELECT activity_id, window_start_ts,
        unnest(['video_started', 'video_completed', 'quiz_completed', 'project_completed']) AS step,
        unnest([video_started_ts, video_completed_ts, quiz_completed_ts, project_completed_ts])
            AS moment
    FROM silver_activity_windows
    NATURAL LEFT JOIN video_rollup
    NATURAL LEFT JOIN silver_activity_assessment_signals
)
WHERE moment IS NOT NULL
GROUP BY ALL
