-- uses: live_cells, build_counties
WITH lines AS (
    SELECT file_id, row_id, file_label[1] AS type_code, last_total,
           coalesce(repeat('0', 2 - length(statefips)) || statefips, '00') AS statefips,
           coalesce(repeat('0', 5 - length(countyfips)) || countyfips, '00000') AS countyfips,
           CASE WHEN undated > 0 THEN 'refused_file'
                WHEN countyname IS NULL OR state_abbr IS NULL OR gaps > 0 THEN 'incomplete' END AS fault
    FROM feed_rows JOIN feed_files USING (file_id) LEFT JOIN (
        SELECT row_id, count(*) - count(reportdate) AS undated, count(*) - count(total) AS gaps,
               arg_max(total, column_no) AS last_total
        FROM live_cells GROUP BY row_id
    ) USING (row_id)
    WHERE file_label IN ('cases', 'deaths')
), outcomes AS (
    SELECT *, CASE
        WHEN fault IS NOT NULL THEN fault
        WHEN countyname IS NULL THEN 'unknown_county'
        WHEN row_id = max(row_id) OVER (PARTITION BY file_id, statefips, countyfips, fault) THEN 'loaded'
        ELSE 'superseded' END AS outcome
    FROM lines LEFT JOIN build_counties USING (statefips, countyfips)
)
SELECT file_id, type_code, statefips, outcome, count(*) AS line_count,
       coalesce(sum(last_total), 0)::BIGINT AS quantity_total
FROM outcomes
GROUP BY ALL
