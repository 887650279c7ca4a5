-- uses: geography_dimension, build_measures
SELECT regionname, divisionname, statefips, statecode, countyfips, countyname, reportdate,
       c.quantity AS cases, d.quantity AS deaths
FROM build_measures c
JOIN build_measures d USING (statefips, countyfips, reportdate)
JOIN geography_dimension USING (statefips, countyfips)
WHERE c.table_name = 'cases' AND d.table_name = 'deaths'
