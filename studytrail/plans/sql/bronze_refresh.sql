SELECT table_name, column_name, counts[1] AS row_count, counts[1] - counts[2] AS null_count,
    counts[3] AS distinct_count
FROM (
    SELECT 'bronze_crm_students' AS table_name, *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM crm_students)
    UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'bronze_bq_messages', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM bq_messages)
    UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'bronze_bq_video_events', *
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM bq_video_events)
    UNPIVOT (counts FOR column_name IN (*))
    UNION ALL
    SELECT 'bronze_bq_assessment_events', *
    FROM (
        SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] FROM bq_assessment_events
    )
    UNPIVOT (counts FOR column_name IN (*))
)
