-- Multiplicity of each (gender, age, spending score) point.
SELECT gender, age, spending_score, CAST(count(*) AS BIGINT) AS count FROM shoppers
WHERE age IS NOT NULL AND NOT isnan(nullif(age, 1e308)) AND spending_score IS NOT NULL AND NOT isnan(nullif(spending_score, 1e308))
GROUP BY gender, age, spending_score
