-- uses: fitting_hierarchy, build_regions, build_divisions, build_states
SELECT DISTINCT regionid, divisionid, statefips
FROM fitting_hierarchy
SEMI JOIN build_regions USING (regionid)
SEMI JOIN build_divisions USING (divisionid)
SEMI JOIN build_states USING (statefips)
