-- uses: prepare_population, build_counties
SELECT statefips, countyfips, pop2010, pop2019, NULL::DOUBLE AS annual_avg_all_deaths
FROM prepare_population SEMI JOIN build_counties USING (statefips, countyfips)
WHERE pop2010 IS NOT NULL AND pop2019 IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY statefips, countyfips ORDER BY row_id DESC) = 1
