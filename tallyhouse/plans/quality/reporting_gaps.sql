-- uses: current_counts
WITH calendar AS (
    SELECT type_code, statefips, countyfips, own_last,
           unnest(generate_series(own_first, overall_last, INTERVAL 1 DAY))::DATE AS reportdate
    FROM (
        SELECT type_code, statefips, countyfips, min(reportdate) AS own_first, max(reportdate) AS own_last,
               max(max(reportdate)) OVER () AS overall_last
        FROM current_counts GROUP BY 1, 2, 3
    )
), missing AS (
    SELECT *, reportdate - row_number() OVER (
               PARTITION BY type_code, statefips, countyfips ORDER BY reportdate)::INTEGER AS run
    FROM calendar ANTI JOIN current_counts USING (type_code, statefips, countyfips, reportdate)
)
SELECT type_code, statefips, countyfips, min(reportdate) AS gap_start, max(reportdate) AS gap_end,
       count(*)::INTEGER AS gap_days, bool_and(reportdate > own_last) AS still_open
FROM missing
GROUP BY type_code, statefips, countyfips, run
