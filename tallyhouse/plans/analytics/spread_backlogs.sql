-- uses: current_counts
WITH grouped AS (
    SELECT statefips, countyfips, reportdate, quantity AS cases,
           min(reportdate) FILTER (quantity != 0) OVER (
               PARTITION BY statefips, countyfips ORDER BY reportdate DESC) AS released_on
    FROM current_counts
    WHERE type_code = 'c'
), sized AS (
    SELECT *, max(cases) OVER backlog AS q, count(*) OVER backlog AS n,
           row_number() OVER (backlog ORDER BY reportdate) AS place
    FROM grouped
    WINDOW backlog AS (PARTITION BY statefips, countyfips, released_on)
)
SELECT statefips, countyfips, reportdate, cases,
       CASE WHEN q > 0 THEN (q + place - 1) // n ELSE cases END AS spread_cases
FROM sized
