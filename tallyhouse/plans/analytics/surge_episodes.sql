-- uses: running_totals, residents
WITH days AS (
    SELECT statefips, countyfips, reportdate,
           sum(quantity) OVER (PARTITION BY statefips, countyfips ORDER BY reportdate ROWS 6 PRECEDING) AS week_cases,
           week_cases * 100000 >= 200 * population AS high
    FROM running_totals NATURAL JOIN residents
    WHERE type_code = 'c'
), runs AS (
    SELECT *, count(*) FILTER (NOT high) OVER (PARTITION BY statefips, countyfips ORDER BY reportdate) AS run FROM days
)
SELECT statefips, countyfips, min(reportdate) AS start_date, max(reportdate) AS end_date,
       count(*)::INTEGER AS episode_days, first(reportdate ORDER BY week_cases DESC, reportdate) AS peak_date,
       max(week_cases)::BIGINT AS peak_cases
FROM runs
WHERE high
GROUP BY statefips, countyfips, run
HAVING episode_days >= 7
