-- Each file's total and quantity per county and date. The newest file of a label has age 1.
-- uses: kept_cells, prepare_daily
WITH ages AS (
    SELECT file_id, row_number() OVER (PARTITION BY file_label ORDER BY published_at DESC, file_id DESC) AS age
    FROM feed_files
)
SELECT file_id, age, type_code, statefips, countyfips, reportdate, total, quantity
FROM prepare_daily NATURAL JOIN kept_cells JOIN ages USING (file_id)
QUALIFY row_number() OVER (
    PARTITION BY file_id, statefips, countyfips, reportdate ORDER BY row_id DESC, column_no DESC) = 1
