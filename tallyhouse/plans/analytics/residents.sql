-- Each county's last population line, if that gives it any residents.
-- uses: prepare_population
SELECT statefips, countyfips, pop2019 AS population, pop2010
FROM prepare_population
WHERE countyfips IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY statefips, countyfips ORDER BY row_id DESC) = 1 AND pop2019 > 0
