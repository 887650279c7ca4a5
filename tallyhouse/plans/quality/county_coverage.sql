-- uses: build_counties, build_census, build_measures
WITH days AS (
    SELECT statefips, countyfips,
           count(*) FILTER (table_name = 'cases') AS case_days,
           count(*) FILTER (table_name = 'deaths') AS death_days,
           count(reportdate) - count(DISTINCT reportdate) AS paired_days,
           max(reportdate) AS last_reportdate
    FROM build_counties LEFT JOIN build_measures USING (statefips, countyfips)
    GROUP BY ALL
), years AS (
    SELECT statefips, countyfips, count(DISTINCT data_year) AS known FROM mortality WHERE deaths IS NOT NULL
    GROUP BY ALL
)
SELECT statefips, countyfips, pop2019 IS NOT NULL AS has_population, coalesce(known, 0) AS mortality_years,
       case_days, death_days, paired_days, last_reportdate
FROM days NATURAL LEFT JOIN build_census NATURAL LEFT JOIN years
