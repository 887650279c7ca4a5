-- uses: current_counts
SELECT statefips, type_code, isodow(reportdate)::INTEGER AS weekday_no, count(*) AS county_days,
       count(*) FILTER (quantity = 0) AS zero_days, sum(quantity)::BIGINT AS total,
       CASE WHEN min(state_mean) > 0 THEN avg(quantity) / min(state_mean) END AS weekday_factor
FROM (SELECT *, avg(quantity) OVER (PARTITION BY statefips, type_code) AS state_mean FROM current_counts)
GROUP BY 1, 2, 3
