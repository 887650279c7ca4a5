-- uses: prepare_counties
SELECT lookup_name, lookup_key, lookup_value
FROM (
    SELECT 'state' AS lookup_name, repeat('0', 2 - length(statefips)) || statefips AS lookup_key,
           statecode AS lookup_value, row_id
    FROM state_geocodes JOIN state_postal_codes ON statename = area_name
    WHERE division_no > 0 AND lookup_key != '00'
    UNION ALL
    SELECT 'county', countyfips, countyname, row_id FROM prepare_counties
)
QUALIFY row_number() OVER (PARTITION BY lookup_name, lookup_key ORDER BY row_id DESC) = 1
