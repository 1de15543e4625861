-- Rows, distinct rows and whether any row repeats, per table.
SELECT table_name, n_rows, n_distinct, n_rows > n_distinct AS has_duplicates FROM (
SELECT 'policy_offers' AS table_name, CAST((SELECT count(*) FROM policy_offers) AS BIGINT) AS n_rows,
       CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM policy_offers)) AS BIGINT) AS n_distinct
UNION ALL SELECT 'partners', (SELECT count(*) FROM partners), (SELECT count(*) FROM (SELECT DISTINCT * FROM partners))
UNION ALL SELECT 'shoppers', (SELECT count(*) FROM shoppers), (SELECT count(*) FROM (SELECT DISTINCT * FROM shoppers))
UNION ALL SELECT 'weekly_refinance', (SELECT count(*) FROM weekly_refinance),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM weekly_refinance))
UNION ALL SELECT 'student_marks', (SELECT count(*) FROM student_marks),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM student_marks))
UNION ALL SELECT 'house_listings', (SELECT count(*) FROM house_listings),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM house_listings))
)
