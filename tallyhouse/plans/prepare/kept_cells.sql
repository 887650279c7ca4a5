-- The cumulative cells of the complete lines of the accepted cases and deaths files.
-- uses: live_cells
SELECT live_cells.*, published_at, file_label[1] AS type_code
FROM live_cells JOIN feed_files USING (file_id)
WHERE file_label IN ('cases', 'deaths')
QUALIFY bool_and(reportdate IS NOT NULL) OVER (PARTITION BY file_id)
    AND bool_and(total IS NOT NULL AND countyname IS NOT NULL AND state_abbr IS NOT NULL) OVER (PARTITION BY row_id)
