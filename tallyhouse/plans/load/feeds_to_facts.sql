-- uses: geography_dimension, released_values
SELECT regionname, divisionname, statefips, statecode, countyfips, countyname, reportdate,
       c.quantity AS cases, d.quantity AS deaths
FROM released_values c
JOIN released_values d USING (age, statefips, countyfips, reportdate)
JOIN geography_dimension USING (statefips, countyfips)
WHERE age = 1 AND c.type_code = 'c' AND d.type_code = 'd'
