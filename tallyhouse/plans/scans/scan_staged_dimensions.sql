-- uses: classified_lines
SELECT line_id, file_layout, try_cast(f[1] AS INTEGER) AS regionid, f[2] AS regionname,
       try_cast(f[3] AS INTEGER) AS divisionid, f[4] AS divisionname,
       f[5] AS statefips, f[6] AS statename, f[7] AS statecode
FROM classified_lines WHERE file_layout = 'hierarchy' AND reason IS NULL
UNION ALL BY NAME
SELECT line_id, file_layout, f[1] AS statefips, f[2] AS countyfips, f[3] AS countyname
FROM classified_lines WHERE file_layout = 'counties' AND reason IS NULL
UNION ALL BY NAME
SELECT line_id, file_layout, f[1] AS statefips, f[2] AS countyfips,
       try_cast(f[3] AS BIGINT) AS pop2010, try_cast(f[4] AS BIGINT) AS pop2019
FROM classified_lines WHERE file_layout = 'population' AND reason IS NULL
