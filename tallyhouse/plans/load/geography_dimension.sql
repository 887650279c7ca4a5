-- uses: build_regions, build_divisions, build_states, build_counties, build_bridge
SELECT regionid, regionname, divisionid, divisionname, statefips, statecode, countyfips, countyname
FROM build_counties
JOIN build_states USING (statefips)
JOIN build_bridge USING (statefips)
JOIN build_divisions USING (divisionid)
JOIN build_regions USING (regionid)
