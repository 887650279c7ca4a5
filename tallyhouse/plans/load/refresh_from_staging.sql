-- uses: scan_staged_daily, scan_staged_dimensions
WITH hierarchy AS (
    SELECT *
    FROM (SELECT regionid, regionname, divisionid, divisionname, statefips, statename, statecode
          FROM scan_staged_dimensions)
    WHERE COLUMNS(*) IS NOT NULL
), regions AS (
    SELECT regionid FROM hierarchy GROUP BY regionid HAVING count(DISTINCT regionname) = 1
), divisions AS (
    SELECT divisionid FROM hierarchy GROUP BY divisionid HAVING count(DISTINCT divisionname) = 1
), states AS (
    SELECT statefips FROM hierarchy GROUP BY statefips HAVING count(DISTINCT (statecode, statename)) = 1
), bridge AS (
    SELECT DISTINCT regionid, divisionid, statefips
    FROM hierarchy NATURAL JOIN regions NATURAL JOIN divisions NATURAL JOIN states
), counties AS (
    SELECT DISTINCT statefips, countyfips
    FROM scan_staged_dimensions NATURAL JOIN states
    WHERE countyfips IS NOT NULL AND countyname IS NOT NULL
), census AS (
    SELECT statefips, countyfips, arg_max(pop2019, line_id) AS pop2019
    FROM scan_staged_dimensions NATURAL JOIN counties
    WHERE pop2010 IS NOT NULL AND pop2019 IS NOT NULL
    GROUP BY ALL
), measures AS (
    SELECT type_code, arg_max(quantity, line_id) AS quantity
    FROM scan_staged_daily NATURAL JOIN counties
    WHERE reportdate IS NOT NULL AND quantity IS NOT NULL
    GROUP BY type_code, statefips, countyfips, reportdate
)
SELECT 'census' AS table_name, count(*) AS row_count, coalesce(sum(pop2019), 0)::BIGINT AS control_total,
       count(deaths) AS averages_filled
FROM census NATURAL LEFT JOIN (SELECT statefips, countyfips, sum(deaths) AS deaths FROM mortality GROUP BY ALL)
UNION ALL SELECT 'regions', count(*), 0, 0 FROM regions
UNION ALL SELECT 'divisions', count(*), 0, 0 FROM divisions
UNION ALL SELECT 'states', count(*), 0, 0 FROM states
UNION ALL SELECT 'counties', count(*), 0, 0 FROM counties
UNION ALL SELECT 'bridge', count(*), 0, 0 FROM bridge
UNION ALL SELECT 'cases', count(*), coalesce(sum(quantity), 0)::BIGINT, 0 FROM measures WHERE type_code = 'c'
UNION ALL SELECT 'deaths', count(*), coalesce(sum(quantity), 0)::BIGINT, 0 FROM measures WHERE type_code = 'd'
