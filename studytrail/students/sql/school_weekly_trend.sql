WITH weekly AS (
    SELECT school_id, date_trunc('week', window_start_ts)::DATE AS prompt_week,
        count(DISTINCT student_id) AS students, count(*) AS pairs_prompted,
        count(*) FILTER (video_max_progress > 0) AS pairs_watched,
        pairs_watched / pairs_prompted AS watch_rate
    FROM prompted_engagement
    JOIN roster_rows USING (student_id)
    WHERE school_id IS NOT NULL
    GROUP BY school_id, prompt_week
),
compared AS (
    SELECT weekly.*, sum(earlier.pairs_prompted) AS prompted, sum(earlier.pairs_watched) AS watched
    FROM weekly
    LEFT JOIN weekly AS earlier
        ON earlier.school_id = weekly.school_id
        AND weekly.prompt_week - earlier.prompt_week BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT * EXCLUDE (prompted, watched, pooled), watched / prompted AS usual_watch_rate,
    (usual_watch_rate - watch_rate
        > 3 * sqrt(pooled * (1 - pooled) * (1 / prompted + 1 / pairs_prompted))
    ) IS TRUE AS has_dropped
FROM (SELECT *, (watched + pairs_watched) / (prompted + pairs_prompted) AS pooled FROM compared)
