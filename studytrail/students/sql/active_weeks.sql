-- The weeks, by their Monday, in which each student did something.
SELECT DISTINCT student_id, date_trunc('week', action_ts)::DATE AS week FROM student_actions
