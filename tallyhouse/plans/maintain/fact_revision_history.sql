-- uses: complete_records
WITH changes AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM complete_records)
    QUALIFY quantity IS DISTINCT FROM lag(quantity) OVER (
        PARTITION BY type_code, statefips, countyfips, reportdate ORDER BY received_at, record_id)
)
SELECT type_code, statefips, countyfips, reportdate, (row_number() OVER history)::INTEGER AS version_no,
       quantity, received_at AS valid_from, lead(received_at) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY type_code, statefips, countyfips, reportdate ORDER BY received_at, record_id)
