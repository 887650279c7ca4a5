-- uses: fitting_hierarchy
SELECT * FROM (SELECT DISTINCT regionid, regionname FROM fitting_hierarchy)
QUALIFY count(*) OVER (PARTITION BY regionid) = 1
