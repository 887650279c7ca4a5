-- uses: fitting_hierarchy
SELECT * FROM (SELECT DISTINCT statefips, statecode, statename FROM fitting_hierarchy)
QUALIFY count(*) OVER (PARTITION BY statefips) = 1
