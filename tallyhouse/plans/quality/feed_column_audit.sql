-- uses: feed_headings
WITH counted AS (
    SELECT file_id, column_no, heading, reportdate,
           count(totals[column_no]) AS filled_rows, count(row_id) - filled_rows AS empty_rows,
           CASE WHEN filled_rows = 0 THEN 'empty' WHEN reportdate IS NULL THEN 'bad_heading' ELSE 'kept' END
               AS column_status
    FROM feed_headings LEFT JOIN feed_rows USING (file_id)
    GROUP BY 1, 2, 3, 4
)
SELECT *, CASE WHEN column_status = 'kept' THEN
           (reportdate - lag(reportdate) OVER (PARTITION BY file_id, column_status ORDER BY column_no))::INTEGER
       END AS span_days
FROM counted
