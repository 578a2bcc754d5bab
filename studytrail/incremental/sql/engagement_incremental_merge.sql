-- However the logs are cut into deliveries, the merged mart is that of a full refresh.
SELECT * FROM gold_activity_engagement
