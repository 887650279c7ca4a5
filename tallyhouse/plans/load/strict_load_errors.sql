-- uses: candidate_faults, prepare_counties, prepare_hierarchy
WITH marked AS (
    SELECT table_name,
           len(missing) > 0 AS not_null,
           len(overlong) > 0 AS too_long,
           count(key_text) OVER (PARTITION BY table_name, key_text) > 1 AS primary_key,
           table_name = 'counties' AND statefips NOT IN (SELECT statefips FROM prepare_hierarchy) AS foreign_key
    FROM candidate_faults own
    WHERE table_name NOT IN ('census', 'cases', 'deaths')
       OR EXISTS (SELECT 1 FROM prepare_counties WHERE statefips = own.statefips AND countyfips = own.countyfips)
), counted AS (
    SELECT 'build_' || CASE WHEN table_name IN ('cases', 'deaths') THEN 'measures' ELSE table_name END AS progname,
           errcode, count(*) AS bad_rows, string_agg(DISTINCT table_name, ' and ' ORDER BY table_name) AS culprits
    FROM marked UNPIVOT (broken FOR errcode IN (not_null, too_long, primary_key, foreign_key))
    WHERE broken
    GROUP BY ALL
)
SELECT progname, errcode, bad_rows, TIMESTAMP '2021-07-01' AS progtime,
       format('{} rows of {} break a {} constraint', bad_rows, culprits, errcode) AS errmesg
FROM counted
