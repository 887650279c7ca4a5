-- uses: current_counts
SELECT statefips, countyfips, reportdate, quantity AS cases, (count(*) OVER history)::INTEGER AS history_days,
       median(quantity) OVER history AS usual_cases
FROM current_counts
WHERE type_code = 'c'
WINDOW history AS (
    PARTITION BY statefips, countyfips ORDER BY reportdate
    RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
QUALIFY history_days >= 7 AND cases >= 20 AND cases > 5 * usual_cases
