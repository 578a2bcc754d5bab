SELECT activity_id, count(*) AS pairs, avg(x) AS mean_progress, avg(y) AS mean_percent,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN regr_slope(y, x) END AS slope
FROM (
    SELECT activity_id, least(100, greatest(0, video_max_progress)) AS x, percentage AS y
    FROM score_percentages
    NATURAL LEFT JOIN video_rollup
    WHERE assessment_type = 'quiz' AND percentage IS NOT NULL
)
GROUP BY activity_id
HAVING pairs >= 5
