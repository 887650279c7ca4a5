-- uses: current_counts
SELECT * EXCLUDE (annual), annual * day(last_day(report_month)) / 365 AS usual_deaths, deaths / usual_deaths AS burden
FROM (
    SELECT statefips, countyfips, date_trunc('month', reportdate)::DATE AS report_month,
           sum(quantity)::BIGINT AS deaths, count(*) AS days_reported
    FROM current_counts WHERE type_code = 'd' GROUP BY ALL
)
NATURAL JOIN (SELECT statefips, countyfips, sum(deaths) / 4 AS annual FROM mortality GROUP BY ALL)
WHERE annual > 0
