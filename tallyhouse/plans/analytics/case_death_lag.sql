-- uses: state_totals
SELECT statefips, (d.reportdate - c.reportdate)::INTEGER AS lag_days, count(*) AS pair_count,
       CASE WHEN least(count(DISTINCT c.total), count(DISTINCT d.total)) > 1 THEN corr(c.total, d.total) END
           AS correlation
FROM state_totals c JOIN state_totals d USING (statefips)
WHERE c.type_code = 'c' AND d.type_code = 'd' AND lag_days BETWEEN 0 AND 28
GROUP BY 1, 2
HAVING pair_count >= 3
