-- Once the streams have caught up, they agree with the batch model.
SELECT * FROM silver_video_events
