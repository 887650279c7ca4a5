SELECT coalesce(statefips, '') AS statefips, received_at::DATE AS received_date, count(*) AS record_count,
       count(*) FILTER (reportdate < received_at::DATE - 7) AS late_records,
       count(*) FILTER (quantity < 0) AS negative_records,
       count(*) FILTER ((statefips || countyfips || reportdate || quantity || type_code) IS NULL) AS incomplete_records
FROM (SELECT DISTINCT * FROM staged_daily)
GROUP BY 1, 2
