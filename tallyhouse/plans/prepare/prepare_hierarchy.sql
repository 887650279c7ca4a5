-- uses: clean_names
WITH listing AS (
    SELECT region_no, division_no, repeat('0', 2 - length(statefips)) || statefips AS statefips, area_name
    FROM state_geocodes
    WHERE COLUMNS(*) IS NOT NULL
)
SELECT state.region_no AS regionid, region_name.clean_name AS regionname,
       state.division_no AS divisionid, division_name.clean_name AS divisionname,
       state.statefips, statename, statecode
FROM listing state
JOIN listing division USING (region_no, division_no)
JOIN listing region ON region.region_no = state.region_no AND region.division_no = 0
JOIN state_postal_codes ON statename = state.area_name
JOIN clean_names region_name ON region_name.kind = 'region' AND region_name.area_name = region.area_name
JOIN clean_names division_name ON division_name.kind = 'division' AND division_name.area_name = division.area_name
WHERE state.division_no > 0 AND state.statefips != '00' AND division.statefips = '00'
