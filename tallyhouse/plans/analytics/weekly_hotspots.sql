-- uses: weekly_growth, residents
SELECT week_start,
       row_number() OVER (
           PARTITION BY week_start ORDER BY cases / population DESC, statefips, countyfips)::INTEGER AS place_no,
       statefips, countyfips, population, cases, 100000 * cases / population AS case_rate
FROM weekly_growth NATURAL JOIN residents
WHERE population >= 10000 AND cases > 0
QUALIFY place_no <= 10
