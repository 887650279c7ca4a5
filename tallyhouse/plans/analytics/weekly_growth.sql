-- uses: current_counts
WITH weeks AS (
    SELECT statefips, countyfips, date_trunc('week', reportdate)::DATE AS week_start, sum(quantity)::BIGINT AS cases
    FROM current_counts WHERE type_code = 'c' GROUP BY ALL
)
SELECT *, CASE WHEN previous_cases > 0 THEN cases / previous_cases END AS growth,
       CASE WHEN growth > 1 THEN 7 * ln(2) / ln(growth) END AS doubling_days
FROM weeks
NATURAL LEFT JOIN (SELECT statefips, countyfips, week_start + 7 AS week_start, cases AS previous_cases FROM weeks)
