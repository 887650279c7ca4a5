-- Every line's cell under every heading of its file that has a total in some line.
-- uses: feed_headings
SELECT file_id, row_id, column_no, reportdate, countyname, state_abbr, totals[column_no] AS total,
       coalesce(repeat('0', 2 - length(statefips)) || statefips, '00') AS statefips,
       coalesce(repeat('0', 5 - length(countyfips)) || countyfips, '00000') AS countyfips
FROM feed_rows JOIN feed_headings USING (file_id)
QUALIFY count(total) OVER (PARTITION BY file_id, column_no) > 0
