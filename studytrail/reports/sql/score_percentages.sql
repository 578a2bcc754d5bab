-- The latest scores of known activities in percent of full marks; null for impossible marks.
SELECT student_id, activity_id, assessment_type,
    CASE WHEN isfinite(max_score) AND max_score > 0 AND score BETWEEN 0 AND max_score
        THEN 100 * score / max_score END AS percentage
FROM assessment_latest_scores
WHERE activity_id IS NOT NULL
