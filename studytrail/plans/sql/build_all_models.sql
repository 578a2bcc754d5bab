SELECT model, split_part(model, '_', 1) AS layer,
    if(model LIKE 'silver%', 'view', 'table') AS materialized, row_count
FROM (
    SELECT
        (SELECT count(*) FROM crm_students) AS bronze_crm_students,
        (SELECT count(*) FROM bq_messages) AS bronze_bq_messages,
        (SELECT count(*) FROM bq_video_events) AS bronze_bq_video_events,
        (SELECT count(*) FROM bq_assessment_events) AS bronze_bq_assessment_events,
        (SELECT count(*) FROM silver_activity_windows) AS silver_activity_windows,
        (SELECT count(*) FROM silver_video_events) AS silver_video_events,
        (SELECT count(*) FROM silver_assessment_events) AS silver_assessment_events,
        (SELECT count(*) FROM silver_activity_spine) AS silver_activity_spine,
        (SELECT count(*) FROM silver_activity_message_signals) AS silver_activity_message_signals,
        (SELECT count(*) FROM silver_activity_video_signals) AS silver_activity_video_signals,
        (SELECT count(*) FROM silver_activity_assessment_signals)
            AS silver_activity_assessment_signals,
        (SELECT count(*) FROM gold_activity_engagement) AS gold_activity_engagement,
        (SELECT count(*) FROM gold_activity_funnel) AS gold_activity_funnel,
        (SELECT count(*) FROM gold_cumulative_engagement) AS gold_cumulative_engagement
)
UNPIVOT (row_count FOR model IN (*))
