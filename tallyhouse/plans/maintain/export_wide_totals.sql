-- uses: current_counts
SELECT type_code, statefips, countyfips, list(total ORDER BY reportdate) AS totals
FROM (
    SELECT *, sum(coalesce(quantity, 0)) OVER (
               PARTITION BY type_code, statefips, countyfips ORDER BY reportdate)::BIGINT AS total
    FROM (SELECT DISTINCT type_code, statefips, countyfips FROM current_counts)
    JOIN (SELECT DISTINCT type_code, reportdate FROM current_counts) USING (type_code)
    LEFT JOIN current_counts USING (type_code, statefips, countyfips, reportdate)
)
GROUP BY ALL
