-- uses: complete_records
SELECT statefips, type_code, count(*) AS reports, avg(delay) AS mean_delay,
       list(delay ORDER BY delay)[(50 * count(*) + 99) // 100] AS median_delay,
       list(delay ORDER BY delay)[(95 * count(*) + 99) // 100] AS p95_delay,
       max(delay) AS max_delay, count(*) FILTER (quantities > 1) AS corrected
FROM (
    SELECT statefips, type_code, (min(received_at)::DATE - reportdate)::INTEGER AS delay,
           count(DISTINCT quantity) AS quantities
    FROM complete_records
    GROUP BY type_code, statefips, countyfips, reportdate
)
GROUP BY statefips, type_code
