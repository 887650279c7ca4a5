-- uses: current_counts
SELECT type_code, statefips, countyfips, count(*) FILTER (quantity < 0) AS negative_days,
       (sum(quantity) FILTER (quantity < 0))::BIGINT AS negative_total, min(quantity) AS worst_quantity,
       first(reportdate ORDER BY quantity, reportdate) AS worst_date,
       -negative_total / sum(quantity) FILTER (quantity > 0) AS share_taken_back
FROM current_counts
GROUP BY 1, 2, 3
HAVING negative_days > 0
