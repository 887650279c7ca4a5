-- uses: quarantine_rejects
SELECT file_name, file_layout,
       count(*) FILTER (line_no = 1) AS lines_skipped,
       count(*) FILTER (line_no != 1) AS lines_read,
       lines_read - count(reason) AS lines_accepted,
       count(reason) AS lines_rejected,
       count(*) FILTER (reason = 'all_null') AS lines_all_null
FROM staged_lines LEFT JOIN (SELECT line_id, reason FROM quarantine_rejects) USING (line_id)
GROUP BY file_name, file_layout
