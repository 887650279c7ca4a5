-- The unscreened rows of all eight tables, with their key as text and their values by column name.
-- uses: prepare_hierarchy, prepare_counties, prepare_population
SELECT 'counties' AS table_name, row_id AS source_id, statefips, countyfips,
       statefips || '|' || countyfips AS key_text,
       MAP {'statefips': statefips, 'countyfips': countyfips, 'countyname': countyname} AS cells
FROM prepare_counties
UNION ALL
SELECT 'census', row_id, statefips, countyfips, statefips || '|' || countyfips,
       MAP {'statefips': statefips, 'countyfips': countyfips, 'pop2010': pop2010::TEXT, 'pop2019': pop2019::TEXT}
FROM prepare_population
UNION ALL
SELECT CASE type_code WHEN 'c' THEN 'cases' ELSE 'deaths' END, record_id, statefips, countyfips,
       statefips || '|' || countyfips || '|' || reportdate,
       MAP {'statefips': statefips, 'countyfips': countyfips,
            'reportdate': reportdate::TEXT, 'quantity': quantity::TEXT}
FROM staged_daily WHERE type_code IN ('c', 'd')
UNION ALL
SELECT DISTINCT 'regions', NULL, NULL, NULL, regionid::TEXT, MAP {'regionname': regionname} FROM prepare_hierarchy
UNION ALL
SELECT DISTINCT 'divisions', NULL, NULL, NULL, divisionid::TEXT, MAP {'divisionname': divisionname}
FROM prepare_hierarchy
UNION ALL
SELECT DISTINCT 'states', NULL, statefips, NULL, statefips,
       MAP {'statefips': statefips, 'statecode': statecode, 'statename': statename}
FROM prepare_hierarchy
UNION ALL
SELECT DISTINCT 'bridge', NULL, statefips, NULL, concat_ws('|', regionid, divisionid, statefips),
       MAP {'statefips': statefips}
FROM prepare_hierarchy
