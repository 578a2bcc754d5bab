SELECT *, (rank() OVER (PARTITION BY activity_id ORDER BY students DESC, band))::INT AS band_rank
FROM (
    SELECT activity_id, (floor(progress_percent / 10) * 10)::INT AS band, count(*) AS rewinds,
        count(DISTINCT student_id) AS students,
        avg(previous_progress - progress_percent) AS mean_jump
    FROM video_progress_sessions
    WHERE activity_id IS NOT NULL AND event_type = 'video_progress'
        AND progress_percent >= 0 AND progress_percent < 100
        AND progress_percent < previous_progress
    GROUP BY ALL
)
