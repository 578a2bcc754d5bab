-- The engagement rows of known pairs whose window has a start.
SELECT *
FROM silver_activity_windows
NATURAL JOIN gold_activity_engagement
WHERE window_start_ts IS NOT NULL
