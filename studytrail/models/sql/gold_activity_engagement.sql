SELECT student_id, activity_id,
    (is_reached IS TRUE)::INT AS is_reached,
    first_outbound_ts,
    (has_any_inbound IS TRUE)::INT AS has_any_inbound,
    video_max_progress,
    (video_completed_ts IS NOT NULL)::INT AS has_video_completed,
    (quiz_completed_ts IS NOT NULL)::INT AS quiz_is_completed,
    (project_completed_ts IS NOT NULL)::INT AS project_is_completed,
    list_max([moment FOR moment IN [
        last_message_ts, video_started_ts, video_completed_ts,
        quiz_started_ts, quiz_completed_ts, project_started_ts, project_completed_ts
    ] IF moment > TIMESTAMP '1900-01-01']) AS activity_last_engagement_ts
FROM silver_activity_spine
NATURAL LEFT JOIN silver_activity_message_signals
NATURAL LEFT JOIN video_rollup
NATURAL LEFT JOIN silver_activity_assessment_signals
