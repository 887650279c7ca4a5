-- The county rows of both editions of the area listing.
-- uses: clean_names
WITH padded AS (
    SELECT edition, row_id, area_name,
           coalesce(repeat('0', 2 - length(state_code)) || state_code, '00') AS statefips,
           coalesce(repeat('0', 3 - length(county_code)) || county_code, '000') AS county
    FROM (SELECT 'first' AS edition, * FROM area_geocodes UNION ALL SELECT 'revised', * FROM revised_geocodes)
    WHERE sumlev = 50
)
SELECT edition, row_id, statefips, statefips || county AS countyfips, clean_name AS countyname
FROM padded
LEFT JOIN clean_names ON kind = 'county' AND clean_names.area_name = padded.area_name
WHERE statefips != '72'
