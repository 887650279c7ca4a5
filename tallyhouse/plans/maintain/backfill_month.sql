-- uses: complete_records
SELECT type_code, statefips, countyfips, reportdate, quantity, record_id
FROM complete_records
WHERE received_at < TIMESTAMP '2021-02-05' OR reportdate BETWEEN DATE '2021-01-01' AND DATE '2021-01-31'
QUALIFY row_number() OVER (
    PARTITION BY type_code, statefips, countyfips, reportdate ORDER BY received_at DESC, record_id DESC) = 1
