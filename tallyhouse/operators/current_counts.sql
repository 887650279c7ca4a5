-- The record that arrived last for each measure, county and day.
-- uses: complete_records
SELECT *
FROM complete_records
QUALIFY row_number() OVER (
    PARTITION BY type_code, statefips, countyfips, reportdate ORDER BY received_at DESC, record_id DESC) = 1
