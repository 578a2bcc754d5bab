SELECT activity_id, assessment_type,
    count(percentage) AS valid_scores, count(*) - count(percentage) AS invalid_scores,
    avg(percentage) AS mean_percent, quantile_cont(percentage, 0.25) AS p25_percent,
    median(percentage) AS median_percent, quantile_cont(percentage, 0.75) AS p75_percent
FROM score_percentages
WHERE assessment_type IN ('quiz', 'project')
GROUP BY ALL
