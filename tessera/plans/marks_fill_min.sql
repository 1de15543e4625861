-- Missing student figures replaced by the least study_hours value.
WITH s AS (SELECT DISTINCT ON (student_id) * FROM student_marks),
m AS (SELECT min(study_hours) AS m FROM s)
SELECT student_id, coalesce(study_hours, m) AS study_hours, coalesce(attendance, m) AS attendance,
       coalesce(assignments, m) AS assignments, coalesce(marks, m) AS marks
FROM s, m
