SELECT moment::DATE AS action_date, sum(starts)::BIGINT AS sessions_begun,
    max(students) AS peak_students, first(moment ORDER BY students DESC, moment) AS peak_ts
FROM (
    SELECT moment, count(*) AS students, count(*) FILTER (WHERE start_ts = moment) AS starts
    FROM (
        SELECT DISTINCT unnest([start_ts, end_ts]
            || generate_series((start_ts::DATE + 1)::TIMESTAMP, end_ts, INTERVAL 1 DAY)) AS moment
        FROM study_sessions
    )
    JOIN study_sessions ON moment BETWEEN start_ts AND end_ts
    GROUP BY moment
)
GROUP BY action_date
