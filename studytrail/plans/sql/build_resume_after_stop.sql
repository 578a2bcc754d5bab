-- A resumed build gives the funnel of an unbroken one.
SELECT * FROM gold_activity_funnel
