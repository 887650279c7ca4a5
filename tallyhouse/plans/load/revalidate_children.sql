-- uses: build_census, build_measures, loaded_counties
SELECT child_table, statefips, countyfips, count(*) AS row_count
FROM (
    SELECT 'census' AS child_table, statefips, countyfips FROM build_census
    UNION ALL SELECT table_name, statefips, countyfips FROM build_measures
)
ANTI JOIN (SELECT * FROM loaded_counties WHERE edition = 'revised') USING (statefips, countyfips)
GROUP BY ALL
