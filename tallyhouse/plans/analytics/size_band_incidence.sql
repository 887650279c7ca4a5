-- uses: current_counts, residents
WITH county_months AS (
    SELECT statefips, countyfips, population, pop2010, date_trunc('month', reportdate)::DATE AS report_month,
           sum(if(type_code = 'c', quantity, 0)) AS cases, sum(if(type_code = 'd', quantity, 0)) AS deaths
    FROM current_counts NATURAL JOIN residents
    GROUP BY ALL
)
SELECT CASE WHEN population < 10000 THEN 'small' WHEN population < 100000 THEN 'medium' ELSE 'large' END AS size_band,
       CASE population > pop2010 WHEN true THEN 'growing' WHEN false THEN 'not_growing' ELSE 'unknown' END AS trend,
       report_month, count(*) AS counties, sum(population)::BIGINT AS population,
       sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths,
       100000 * sum(cases) / sum(population) AS case_rate, 100000 * sum(deaths) / sum(population) AS death_rate
FROM county_months
GROUP BY 1, 2, 3
