-- Each state's number of counts and their sum, per measure and day.
-- uses: current_counts
SELECT statefips, type_code, reportdate, count(*) AS counties, sum(quantity)::BIGINT AS total
FROM current_counts
GROUP BY ALL
