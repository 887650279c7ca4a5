-- uses: fact_view
SELECT date_trunc('month', reportdate)::DATE AS report_month, statefips,
       count(*) AS row_count, count(DISTINCT countyfips) AS counties,
       min(reportdate) AS first_date, max(reportdate) AS last_date,
       sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
FROM fact_view
GROUP BY ALL
