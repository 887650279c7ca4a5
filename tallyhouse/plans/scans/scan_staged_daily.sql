-- uses: classified_lines
SELECT line_id, f[1] AS statefips, f[2] AS countyfips, try_cast(f[3] AS DATE) AS reportdate,
       try_cast(f[4] AS BIGINT) AS quantity, f[5] AS type_code
FROM classified_lines
WHERE file_layout = 'daily' AND reason IS NULL
