-- uses: kept_cells
SELECT file_id, row_id, column_no, statefips, countyfips, reportdate,
       total - lag(total, 1, 0) OVER (PARTITION BY row_id ORDER BY column_no) AS quantity, type_code
FROM kept_cells
