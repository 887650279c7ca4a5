-- Only the daily records differ from run to run, so every run finds the same faults in the other tables.
-- uses: strict_load_errors, candidate_faults, prepare_counties
WITH runs (progtime) AS (
    VALUES (TIMESTAMP '2021-01-01'), (TIMESTAMP '2021-04-01')
), marked AS (
    SELECT progtime, table_name, len(missing) > 0 AS not_null, len(overlong) > 0 AS too_long,
           count(key_text) OVER (PARTITION BY progtime, table_name, key_text) > 1 AS primary_key
    FROM candidate_faults
    SEMI JOIN prepare_counties USING (statefips, countyfips)
    JOIN (SELECT DISTINCT record_id AS source_id, received_at FROM staged_daily) USING (source_id)
    JOIN runs ON received_at < progtime
    WHERE table_name IN ('cases', 'deaths')
), entries AS (
    SELECT progtime, 'build_measures' AS progname, errcode, count(*) AS bad_rows,
           format('{} rows of {} break a {} constraint',
                  count(*), string_agg(DISTINCT table_name, ' and ' ORDER BY table_name), errcode) AS errmesg
    FROM marked UNPIVOT (broken FOR errcode IN (not_null, too_long, primary_key))
    WHERE broken
    GROUP BY progtime, errcode
    UNION ALL
    SELECT runs.progtime, progname, errcode, bad_rows, errmesg FROM strict_load_errors, runs
    WHERE progname != 'build_measures'
    UNION ALL
    SELECT progtime, progname, errcode, bad_rows, errmesg FROM strict_load_errors
)
SELECT *, min(progtime) OVER fault AS first_seen, bad_rows - lag(bad_rows) OVER fault AS bad_rows_change
FROM entries
WINDOW fault AS (PARTITION BY progname, errcode ORDER BY progtime)
