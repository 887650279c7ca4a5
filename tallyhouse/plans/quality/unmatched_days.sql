-- uses: current_counts
SELECT statefips, countyfips, reportdate, type_code AS present_type, quantity
FROM current_counts
QUALIFY count(*) OVER (PARTITION BY statefips, countyfips, reportdate) = 1
