-- uses: classified_lines, scan_staged_daily
SELECT line_id,
       CASE WHEN reason IS NOT NULL THEN 'rejected' WHEN type_code = 'c' THEN 'cases'
            WHEN type_code = 'd' THEN 'deaths' ELSE 'unrouted' END AS route,
       statefips, countyfips, reportdate, quantity
FROM classified_lines LEFT JOIN scan_staged_daily USING (line_id)
WHERE file_layout = 'daily'
