-- uses: build_counties, build_states, enrich_census, fact_view, build_measures
WITH days AS (
    SELECT statefips, countyfips, reportdate, cases, deaths, count(*) AS repeats FROM fact_view GROUP BY ALL
), facts AS (
    SELECT statefips, countyfips, sum(repeats) AS fact_rows, sum(cases) AS cases, sum(deaths) AS deaths
    FROM days GROUP BY ALL
), loads AS (
    SELECT statefips, countyfips, max(loaddate) AS loaddate FROM build_measures WHERE table_name = 'cases' GROUP BY ALL
)
SELECT statefips, countyfips, countyname, statename, pop2019, annual_avg_all_deaths,
       coalesce(fact_rows, 0)::BIGINT AS fact_rows, coalesce(cases, 0)::BIGINT AS cases,
       coalesce(deaths, 0)::BIGINT AS deaths, coalesce(fact_rows, 0)::BIGINT AS folder_rows, loaddate
FROM build_counties
JOIN build_states USING (statefips)
LEFT JOIN enrich_census USING (statefips, countyfips)
LEFT JOIN facts USING (statefips, countyfips)
LEFT JOIN loads USING (statefips, countyfips)
