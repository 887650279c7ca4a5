-- The staged cases and deaths records that hold no null.
SELECT *
FROM staged_daily
WHERE type_code IN ('c', 'd')
  AND statefips IS NOT NULL AND countyfips IS NOT NULL AND reportdate IS NOT NULL AND quantity IS NOT NULL
