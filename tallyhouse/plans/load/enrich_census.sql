-- uses: build_census
SELECT statefips, countyfips, pop2010, pop2019, sum(deaths) / 4 AS annual_avg_all_deaths
FROM build_census LEFT JOIN mortality USING (statefips, countyfips)
GROUP BY ALL
