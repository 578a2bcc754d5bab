SELECT least(floor(epoch(window_end_ts - window_start_ts) / 86400), 7)::INT AS days_open,
    count(*) AS pairs_prompted,
    count(*) FILTER (video_max_progress > 0) AS pairs_watched,
    count(*) FILTER (quiz_is_completed = 1) AS pairs_quiz_completed,
    count(*) FILTER (project_is_completed = 1) AS pairs_project_submitted,
    pairs_watched / pairs_prompted AS watch_rate
FROM prompted_engagement
GROUP BY days_open
