-- uses: released_values
SELECT type_code, statefips, countyfips, reportdate,
       max(quantity) FILTER (age = 2) AS old_quantity, max(quantity) FILTER (age = 1) AS new_quantity,
       CASE WHEN old_quantity = new_quantity THEN 'keep' WHEN count(*) = 2 THEN 'update'
            WHEN min(age) = 1 THEN 'insert' ELSE 'delete' END AS merge_action
FROM released_values
WHERE age <= 2
GROUP BY 1, 2, 3, 4
