WITH named AS (
    SELECT *, split_part(file_name, '/', -1) AS name, coalesce(octet_length(file_bytes), 0) AS byte_count
    FROM landed_files
), compared AS (
    SELECT *,
           CASE WHEN name GLOB 'state-geocodes*.xlsx' OR name GLOB 'state_workbook*.xlsx' THEN 'state_workbook'
                WHEN name GLOB 'all-geocodes*.xlsx' OR name GLOB 'area_workbook*.xlsx' THEN 'area_workbook'
                WHEN name GLOB 'co-est*.csv' OR name GLOB 'population*.csv' THEN 'population'
                WHEN name GLOB '*confirmed*.csv' OR name GLOB '*cases*.csv' THEN 'cases'
                WHEN name GLOB '*deaths*.csv' THEN 'deaths' END AS source_kind,
           lag(IF(byte_count > 0, landing_id, NULL) IGNORE NULLS) OVER arrivals AS previous_id,
           lag(IF(byte_count > 0, file_bytes, NULL) IGNORE NULLS) OVER arrivals AS previous_bytes
    FROM named
    WINDOW arrivals AS (PARTITION BY file_name ORDER BY landed_at, landing_id)
)
SELECT landing_id, file_name, source_kind, byte_count, previous_id,
       CASE WHEN source_kind IS NULL THEN 'unmatched'
            WHEN byte_count = 0 THEN 'empty'
            WHEN previous_id IS NULL THEN 'new'
            WHEN file_bytes = previous_bytes THEN 'unchanged'
            ELSE 'changed' END AS outcome
FROM compared
