SELECT student_id, school_id, grade,
    activities_video_80_plus + activities_quiz_completed + activities_project_submitted AS points,
    (rank() OVER (PARTITION BY school_id, grade ORDER BY points DESC))::INT AS place
FROM roster_rows
JOIN student_totals USING (student_id)
WHERE school_id IS NOT NULL AND grade IS NOT NULL AND points > 0
QUALIFY place <= 3
