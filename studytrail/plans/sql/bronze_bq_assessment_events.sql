SELECT * FROM bq_assessment_events
