-- uses: fitting_hierarchy
SELECT * FROM (SELECT DISTINCT divisionid, divisionname FROM fitting_hierarchy)
QUALIFY count(*) OVER (PARTITION BY divisionid) = 1
