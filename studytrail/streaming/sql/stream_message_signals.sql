-- Once the stream has caught up, it agrees with the batch model.
SELECT * FROM silver_activity_message_signals
