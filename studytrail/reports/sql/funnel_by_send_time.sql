SELECT isodow(window_start_ts)::INT AS send_weekday, hour(window_start_ts)::INT AS send_hour,
    count(*) AS pairs_prompted,
    count(*) FILTER (has_any_inbound = 1) AS pairs_replied,
    count(*) FILTER (video_max_progress > 0) AS pairs_watched,
    count(*) FILTER (quiz_is_completed = 1) AS pairs_quiz_completed,
    pairs_watched / pairs_prompted AS watch_rate
FROM prompted_engagement
GROUP BY send_weekday, send_hour
