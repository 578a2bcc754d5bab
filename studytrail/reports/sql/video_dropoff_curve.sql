SELECT activity_id, mark::INT AS mark, count(*) AS viewers,
    count(*) FILTER (video_max_progress >= mark) AS viewers_at_mark,
    viewers_at_mark / viewers AS share
FROM (SELECT *, unnest(generate_series(10, 100, 10)) AS mark FROM video_rollup)
WHERE activity_id IS NOT NULL AND video_max_progress IS NOT NULL
GROUP BY activity_id, mark
