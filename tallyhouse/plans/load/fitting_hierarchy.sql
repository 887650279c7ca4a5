-- The hierarchy rows that fit the staging layout.
-- uses: prepare_hierarchy
SELECT *
FROM prepare_hierarchy
WHERE length(COLUMNS('name$')) BETWEEN 1 AND 30 AND length(COLUMNS('statefips|statecode')) BETWEEN 1 AND 2
