-- uses: current_counts
WITH calendar AS (
    SELECT type_code, statefips, countyfips,
           unnest(generate_series(min(reportdate), max(reportdate), INTERVAL 1 DAY))::DATE AS reportdate
    FROM current_counts
    GROUP BY 1, 2, 3
)
SELECT type_code, statefips, countyfips, reportdate, counts.quantity IS NOT NULL AS reported,
       coalesce(counts.quantity, 0) AS quantity,
       sum(counts.quantity) OVER (
           PARTITION BY type_code, statefips, countyfips ORDER BY reportdate)::BIGINT AS running_total
FROM calendar NATURAL LEFT JOIN current_counts counts
