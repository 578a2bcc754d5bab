SELECT * FROM bq_video_events
