-- uses: released_values
SELECT *, total - lag(total, 1, 0) OVER (PARTITION BY type_code, statefips, countyfips ORDER BY reportdate) AS quantity
FROM (
    SELECT type_code, statefips, countyfips, reportdate, arg_max(file_id, age) AS file_id, arg_max(total, age) AS total
    FROM released_values
    GROUP BY ALL
)
