-- uses: released_values
SELECT file_id, statefips, countyfips, count(*) AS dates_compared, count(*) FILTER (change != 0) AS dates_changed,
       min(reportdate) FILTER (change != 0) AS first_changed,
       first(change ORDER BY abs(change) DESC, reportdate) AS largest_change
FROM (
    SELECT later.file_id, statefips, countyfips, reportdate, later.total - earlier.total AS change
    FROM released_values later JOIN released_values earlier USING (type_code, statefips, countyfips, reportdate)
    WHERE earlier.age = later.age + 1
)
GROUP BY ALL
HAVING dates_changed > 0
