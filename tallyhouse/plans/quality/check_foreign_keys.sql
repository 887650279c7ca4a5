-- The bridge and its parents come from the same rows, so it never lacks a parent.
-- uses: candidate_rows, prepare_counties, prepare_hierarchy
SELECT 'counties' AS child_table, 'states' AS parent_table, statefips AS key_text, count(*) AS row_count
FROM prepare_counties ANTI JOIN prepare_hierarchy USING (statefips)
GROUP BY ALL
UNION ALL
SELECT table_name, 'counties', statefips || '|' || countyfips, count(*)
FROM candidate_rows ANTI JOIN prepare_counties USING (statefips, countyfips)
WHERE statefips IS NOT NULL AND countyfips IS NOT NULL
GROUP BY ALL
