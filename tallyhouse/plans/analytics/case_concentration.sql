-- uses: current_counts, residents
WITH weekly AS (
    SELECT statefips, countyfips, date_trunc('week', reportdate)::DATE AS week_start, population AS people,
           greatest(sum(quantity), 0) AS value
    FROM current_counts JOIN residents USING (statefips, countyfips)
    WHERE type_code = 'c'
    GROUP BY ALL
), placed AS (
    SELECT *, sum(value) OVER area AS total, sum(value) OVER falling - value AS ahead
    FROM (SELECT 'state' AS area_level, statefips AS area_code, * FROM weekly
          UNION ALL SELECT 'nation', 'all', * FROM weekly)
    WINDOW area AS (PARTITION BY area_level, area_code, week_start),
           falling AS (area ORDER BY value / people DESC, statefips, countyfips)
), pairs AS (
    SELECT area_level, area_code, week_start, sum(abs(one.value * two.people - two.value * one.people)) / 2 AS gaps
    FROM placed one JOIN placed two USING (area_level, area_code, week_start)
    GROUP BY ALL
), areas AS (
    SELECT area_level, area_code, week_start, count(*) AS counties, sum(people)::BIGINT AS population,
           sum(value)::BIGINT AS cases,
           sum(people * least(1, (total / 2 - ahead) / value)) FILTER (ahead < total / 2) AS needed
    FROM placed GROUP BY ALL
)
SELECT areas.* EXCLUDE (needed), gaps / nullif(cases, 0) / population AS gini, needed / population AS half_share
FROM areas JOIN pairs USING (area_level, area_code, week_start)
