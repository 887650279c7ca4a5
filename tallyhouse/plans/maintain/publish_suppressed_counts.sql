-- uses: build_measures
WITH weekly AS (
    SELECT table_name, statefips, countyfips, date_trunc('week', reportdate)::DATE AS week_start,
           sum(quantity)::BIGINT AS value, value BETWEEN 1 AND 9 AS small
    FROM build_measures
    GROUP BY table_name, statefips, week_start, ROLLUP (countyfips)
), marked AS (
    SELECT *, small OR (count_if(small) OVER peers = 1 AND row_number() OVER covers = 1) AS withheld
    FROM weekly
    WINDOW peers AS (PARTITION BY table_name, statefips, week_start),
           covers AS (peers ORDER BY CASE WHEN countyfips IS NULL THEN 2 WHEN value >= 10 THEN 1 ELSE 3 END,
                                     value, countyfips)
)
SELECT table_name, statefips, coalesce(countyfips, 'all') AS countyfips, week_start, withheld,
       IF(withheld, NULL, value) AS quantity
FROM marked
