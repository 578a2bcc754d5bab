SELECT * FROM bq_messages
