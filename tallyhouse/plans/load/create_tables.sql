-- uses: classified_lines
SELECT table_name, column_names, count(line_id) AS row_count
FROM (VALUES
    ('regions', 'regionid,regionname'),
    ('divisions', 'divisionid,divisionname'),
    ('states', 'statefips,statecode,statename'),
    ('counties', 'statefips,countyfips,countyname'),
    ('bridge', 'regionid,divisionid,statefips'),
    ('census', 'statefips,countyfips,pop2010,pop2019,annual_avg_all_deaths'),
    ('cases', 'statefips,countyfips,reportdate,quantity,loaddate'),
    ('deaths', 'statefips,countyfips,reportdate,quantity,loaddate'),
    ('stg_hierarchy', 'regionid,regionname,divisionid,divisionname,statefips,statename,statecode'),
    ('stg_counties', 'statefips,countyfips,countyname'),
    ('stg_population', 'statefips,countyfips,pop2010,pop2019'),
    ('stg_daily', 'statefips,countyfips,reportdate,quantity,type_code')
) declared (table_name, column_names)
LEFT JOIN classified_lines ON table_name = 'stg_' || file_layout AND reason IS NULL
GROUP BY ALL
