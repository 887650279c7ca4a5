-- uses: refresh_warehouse
SELECT table_name, CASE WHEN table_name IN ('cases', 'deaths', 'census') THEN 2 ELSE 1 END AS attempt,
       row_count, control_total
FROM refresh_warehouse
