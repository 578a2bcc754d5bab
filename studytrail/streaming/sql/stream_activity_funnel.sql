-- Once the streams have caught up, they agree with the batch mart.
SELECT * FROM gold_activity_funnel
