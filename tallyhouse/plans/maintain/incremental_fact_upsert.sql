-- uses: complete_records
WITH winners AS (
    SELECT *, date_trunc('month', received_at)::DATE AS batch_month
    FROM complete_records
    QUALIFY row_number() OVER (
        PARTITION BY batch_month, type_code, statefips, countyfips, reportdate
        ORDER BY received_at DESC, record_id DESC) = 1
), effects AS (
    SELECT batch_month, type_code,
           count(*) FILTER (replaced IS NULL) AS inserted,
           count(*) FILTER (replaced != quantity) AS updated,
           count(*) FILTER (replaced = quantity) AS unchanged,
           sum(quantity - coalesce(replaced, 0)) AS added
    FROM (
        SELECT *, lag(quantity) OVER (
                   PARTITION BY type_code, statefips, countyfips, reportdate ORDER BY batch_month) AS replaced
        FROM winners
    )
    GROUP BY ALL
)
SELECT * EXCLUDE (added), (sum(inserted) OVER so_far)::BIGINT AS stored_rows,
       (sum(added) OVER so_far)::BIGINT AS stored_total
FROM effects
WINDOW so_far AS (PARTITION BY type_code ORDER BY batch_month)
