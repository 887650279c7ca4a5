-- uses: current_counts, residents
WITH months AS (
    SELECT type_code, statefips, countyfips, date_trunc('month', reportdate)::DATE AS report_month,
           sum(quantity) AS total
    FROM current_counts GROUP BY ALL
)
SELECT type_code, statefips, countyfips, report_month, coalesce(total, 0)::BIGINT AS own_total,
       unassigned * population / sum(population) OVER (PARTITION BY type_code, statefips, report_month) AS allocated
FROM (SELECT type_code, statefips, report_month, total AS unassigned FROM months WHERE countyfips = '00000')
JOIN residents USING (statefips)
LEFT JOIN months USING (type_code, statefips, countyfips, report_month)
WHERE unassigned != 0
