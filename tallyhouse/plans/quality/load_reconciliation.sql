-- uses: build_counties
WITH outcomes AS (
    SELECT statefips, type_code, quantity, CASE
        WHEN coalesce(type_code, '') NOT IN ('c', 'd') THEN 'unrouted'
        WHEN countyname IS NULL THEN 'unknown_county'
        WHEN reportdate IS NULL OR quantity IS NULL THEN 'incomplete'
        WHEN row_number() OVER (
            PARTITION BY type_code, statefips, countyfips, reportdate, quantity IS NULL
            ORDER BY received_at DESC, record_id DESC) = 1 THEN 'loaded'
        ELSE 'superseded' END AS outcome
    FROM staged_daily LEFT JOIN build_counties USING (statefips, countyfips)
)
SELECT coalesce(statefips, '') AS statefips, coalesce(type_code, '') AS type_code, outcome,
       count(*) AS row_count, coalesce(sum(quantity), 0)::BIGINT AS quantity_total
FROM outcomes
GROUP BY 1, 2, 3
