-- uses: current_counts
SELECT type_code, statefips, countyfips, reportdate, (count(*) OVER week)::INTEGER AS days_reported,
       (sum(quantity) OVER week)::BIGINT AS week_total, week_total / 7 AS daily_average
FROM current_counts
WINDOW week AS (PARTITION BY type_code, statefips, countyfips ORDER BY reportdate RANGE INTERVAL 6 DAYS PRECEDING)
