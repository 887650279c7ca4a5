-- uses: running_totals
WITH days AS (
    SELECT statefips, countyfips, reportdate, reported, greatest(quantity, 0) AS cases
    FROM running_totals WHERE type_code = 'c'
), pressures AS (
    SELECT statefips, countyfips, reportdate + delay AS reportdate, sum(cases * (5 - abs(delay - 5))) / 25 AS pressure
    FROM (SELECT *, unnest(generate_series(1, 9))::INTEGER AS delay FROM days)
    GROUP BY 1, 2, 3
)
SELECT statefips, countyfips, reportdate, (sum(cases) OVER week)::BIGINT AS week_cases,
       sum(pressure) OVER week AS week_pressure, (1 + week_cases) / (0.2 + week_pressure) AS reproduction
FROM days NATURAL LEFT JOIN pressures
WINDOW week AS (PARTITION BY statefips, countyfips ORDER BY reportdate ROWS 6 PRECEDING)
QUALIFY reported AND week_cases >= 12 AND reportdate >= min(reportdate) OVER (PARTITION BY statefips, countyfips) + 15
