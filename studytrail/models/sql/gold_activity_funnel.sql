SELECT *,
    students_watched_video / nullif(students_reached, 0) AS cr_reached_to_video,
    students_quiz_attempted / nullif(students_watched_video, 0) AS cr_video_to_quiz_attempt,
    students_quiz_completed / nullif(students_quiz_attempted, 0) AS cr_quiz_attempt_to_complete,
    students_project_submitted / nullif(students_quiz_completed, 0) AS cr_quiz_complete_to_project
FROM funnel_counts
