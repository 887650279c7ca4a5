-- uses: build_regions, build_divisions, build_states, build_counties, build_bridge, build_measures, enrich_census
SELECT 'census' AS table_name, count(*) AS row_count, coalesce(sum(pop2019), 0)::BIGINT AS control_total,
       count(annual_avg_all_deaths) AS averages_filled
FROM enrich_census
UNION ALL SELECT 'regions', count(*), 0, 0 FROM build_regions
UNION ALL SELECT 'divisions', count(*), 0, 0 FROM build_divisions
UNION ALL SELECT 'states', count(*), 0, 0 FROM build_states
UNION ALL SELECT 'counties', count(*), 0, 0 FROM build_counties
UNION ALL SELECT 'bridge', count(*), 0, 0 FROM build_bridge
UNION ALL
SELECT table_name, count(quantity), coalesce(sum(quantity), 0)::BIGINT, 0
FROM (VALUES ('cases'), ('deaths')) measures (table_name) LEFT JOIN build_measures USING (table_name)
GROUP BY table_name
