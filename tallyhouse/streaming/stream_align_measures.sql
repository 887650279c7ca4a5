-- uses: complete_records, current_counts
SELECT statefips, countyfips, reportdate, max(quantity) FILTER (type_code = 'c') AS cases,
       max(quantity) FILTER (type_code = 'd') AS deaths, max(first_received) AS paired_at
FROM current_counts NATURAL JOIN (
    SELECT type_code, statefips, countyfips, reportdate, min(received_at) AS first_received
    FROM complete_records GROUP BY ALL
)
GROUP BY ALL
HAVING count(*) = 2
