-- uses: loaded_counties
SELECT statefips, countyfips,
       CASE edition WHEN 'first' THEN DATE '2019-01-01' ELSE DATE '2020-01-01' END AS valid_from,
       CASE WHEN edition = 'first' AND change_kind != 'same' THEN DATE '2020-01-01' END AS valid_to,
       countyname, change_kind
FROM (
    SELECT *, CASE
        WHEN count(DISTINCT countyname) OVER county = 2 THEN 'renamed'
        WHEN count(*) OVER county = 2 THEN 'same'
        WHEN edition = 'first' THEN 'retired'
        ELSE 'added' END AS change_kind
    FROM loaded_counties
    WINDOW county AS (PARTITION BY statefips, countyfips)
)
WHERE edition = 'first' OR change_kind != 'same'
