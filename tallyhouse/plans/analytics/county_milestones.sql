-- uses: running_totals, rolling_average
SELECT statefips, countyfips,
       min(reportdate) FILTER (type_code = 'c' AND running_total >= 1) AS first_case,
       min(reportdate) FILTER (type_code = 'c' AND running_total >= 100) AS hundredth_case,
       min(reportdate) FILTER (type_code = 'd' AND running_total >= 1) AS first_death,
       first(reportdate ORDER BY week_total DESC, reportdate) FILTER (type_code = 'c') AS peak_date,
       max(week_total) FILTER (type_code = 'c') AS peak_cases
FROM running_totals NATURAL JOIN rolling_average
GROUP BY ALL
