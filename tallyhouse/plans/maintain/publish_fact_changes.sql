-- uses: complete_records, geography_dimension
WITH moments (update_no, cutoff) AS (
    VALUES (0, TIMESTAMP '2021-02-05'), (1, TIMESTAMP '2021-02-20'), (2, TIMESTAMP 'infinity')
), known AS (
    SELECT *
    FROM complete_records
    SEMI JOIN geography_dimension USING (statefips, countyfips)
    JOIN moments ON received_at < cutoff
    QUALIFY row_number() OVER (
        PARTITION BY update_no, type_code, statefips, countyfips, reportdate
        ORDER BY received_at DESC, record_id DESC) = 1
), days AS (
    SELECT update_no, statefips, countyfips, reportdate,
           max(quantity) FILTER (type_code = 'c') AS new_cases, max(quantity) FILTER (type_code = 'd') AS new_deaths
    FROM known GROUP BY ALL HAVING count(*) = 2
)
SELECT update_no, statefips, countyfips, reportdate,
       IF(lag(new_cases) OVER updates IS NULL, 'insert', 'update') AS change_kind,
       lag(new_cases) OVER updates AS old_cases, lag(new_deaths) OVER updates AS old_deaths, new_cases, new_deaths
FROM days
WINDOW updates AS (PARTITION BY statefips, countyfips, reportdate ORDER BY update_no)
QUALIFY update_no > 0 AND (old_cases IS DISTINCT FROM new_cases OR old_deaths IS DISTINCT FROM new_deaths)
