-- uses: current_counts, build_counties
SELECT CASE type_code WHEN 'c' THEN 'cases' ELSE 'deaths' END AS table_name,
       statefips, countyfips, reportdate, quantity, TIMESTAMP '2021-07-01' AS loaddate
FROM current_counts SEMI JOIN build_counties USING (statefips, countyfips)
