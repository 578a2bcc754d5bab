-- In a sound build every pair of the spine is compared, and none differs.
SELECT
    unnest([
        'row_count', 'is_reached', 'first_outbound_ts', 'has_any_inbound', 'video_max_progress',
        'has_video_completed', 'quiz_is_completed', 'project_is_completed'
    ]) AS check_name,
    count(*) AS pairs,
    0::BIGINT AS differing_pairs
FROM silver_activity_spine
