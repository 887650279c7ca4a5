-- uses: live_cells
SELECT file_id, row_id,
       coalesce(repeat('0', 2 - length(statefips)) || statefips, '00') AS statefips,
       coalesce(repeat('0', 5 - length(countyfips)) || countyfips, '00000') AS countyfips,
       CASE WHEN countyname IS NULL THEN 'no_name' WHEN state_abbr IS NULL THEN 'no_state'
            WHEN gaps > 0 THEN 'no_total' END AS reason,
       coalesce(gaps, 0)::INTEGER AS missing_totals, last_total
FROM feed_rows SEMI JOIN feed_files USING (file_id) LEFT JOIN (
    SELECT row_id, count(*) - count(total) AS gaps, arg_max(total, column_no) AS last_total
    FROM live_cells GROUP BY row_id
) USING (row_id)
WHERE reason IS NOT NULL
