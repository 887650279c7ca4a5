-- uses: fitting_hierarchy, build_regions, build_divisions, build_states
WITH listing AS (
    SELECT row_id, region_no AS regionid, division_no AS divisionid,
           repeat('0', 2 - length(statefips)) || statefips AS statefips, area_name AS statename
    FROM state_geocodes
    WHERE statefips IS NOT NULL AND area_name IS NOT NULL
)
SELECT *
FROM (
    SELECT *, CASE
        WHEN statename NOT IN (SELECT statename FROM state_postal_codes) THEN 'no_postal_code'
        WHEN NOT EXISTS (FROM listing WHERE regionid = own.regionid AND divisionid = own.divisionid AND statefips = '00')
            THEN 'no_division'
        WHEN NOT EXISTS (FROM listing WHERE regionid = own.regionid AND divisionid = 0) THEN 'no_region'
        WHEN NOT EXISTS (
            FROM fitting_hierarchy
            WHERE regionid = own.regionid AND divisionid = own.divisionid
              AND statefips = own.statefips AND statename = own.statename) THEN 'does_not_fit'
        WHEN statefips NOT IN (SELECT statefips FROM build_states) THEN 'disputed_state'
        WHEN divisionid NOT IN (SELECT divisionid FROM build_divisions) THEN 'disputed_division'
        WHEN regionid NOT IN (SELECT regionid FROM build_regions) THEN 'disputed_region' END AS reason
    FROM listing own
    WHERE divisionid > 0 AND statefips != '00'
)
WHERE reason IS NOT NULL
