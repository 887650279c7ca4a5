-- The counties that each edition of the area listing loads.
-- uses: listed_counties, build_states
SELECT edition, statefips, countyfips, arg_max(countyname, row_id) AS countyname
FROM listed_counties SEMI JOIN build_states USING (statefips)
WHERE length(countyfips) <= 5 AND length(countyname) BETWEEN 1 AND 100
GROUP BY ALL
