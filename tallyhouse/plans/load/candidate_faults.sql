-- The unscreened rows, each with the names of its missing columns and of those that are too long.
-- uses: candidate_rows
SELECT * EXCLUDE (cells),
       [cell.key FOR cell IN map_entries(cells) IF coalesce(cell.value, '') = ''] AS missing,
       [cell.key FOR cell IN map_entries(cells) IF length(cell.value) > CASE
            WHEN cell.key IN ('statefips', 'statecode') THEN 2
            WHEN cell.key = 'countyfips' THEN 5
            WHEN cell.key = 'countyname' THEN 100
            ELSE 50 END] AS overlong
FROM candidate_rows
