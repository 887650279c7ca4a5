-- uses: fact_view, geography_dimension
WITH members AS (
    SELECT statefips, countyfips, 'nation' AS area_level, 'all' AS area_code, 'all' AS area_name
    FROM geography_dimension
    UNION SELECT statefips, countyfips, 'region', regionid::TEXT, regionname FROM geography_dimension
    UNION SELECT statefips, countyfips, 'division', divisionid::TEXT, divisionname FROM geography_dimension
    UNION SELECT statefips, countyfips, 'state', statefips, statecode FROM geography_dimension
)
SELECT area_level, area_code, area_name, reportdate, count(*) AS counties,
       sum(cases)::BIGINT AS cases, sum(deaths)::BIGINT AS deaths
FROM (SELECT DISTINCT statefips, countyfips, reportdate, cases, deaths FROM fact_view) NATURAL JOIN members
GROUP BY ALL
