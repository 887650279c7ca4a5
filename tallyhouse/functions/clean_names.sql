-- Every area name in the inputs, cut at its label or suffix, trimmed and title-cased.
WITH county_names AS (
    SELECT area_name FROM area_geocodes WHERE sumlev = 50
    UNION SELECT area_name FROM revised_geocodes WHERE sumlev = 50
    UNION SELECT countyname FROM feed_rows
), cut AS (
    SELECT 'county' AS kind, area_name,
           split_part(area_name, CASE WHEN contains(area_name, 'County') THEN 'County' ELSE 'Parish' END, 1) AS text
    FROM county_names
    UNION SELECT 'region', area_name, split_part(area_name, 'Region', 1) FROM state_geocodes
    UNION SELECT 'division', area_name, split_part(area_name, 'Division', 1) FROM state_geocodes
), trimmed AS (
    SELECT kind, area_name, regexp_replace(text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text
    FROM cut
    WHERE area_name IS NOT NULL
)
SELECT kind, area_name, coalesce(array_to_string([
           CASE WHEN place > 1 AND regexp_matches(text[place - 1], '[\p{Lu}\p{Ll}\p{Lt}]')
                THEN lower(text[place]) ELSE upper(text[place]) END
           FOR place IN generate_series(1, length(text))], ''), '') AS clean_name
FROM trimmed
