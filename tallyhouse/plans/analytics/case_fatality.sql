-- uses: state_totals
SELECT statefips, today AS reportdate,
       sum(if(type_code = 'c', total, 0))::BIGINT AS total_cases,
       sum(if(type_code = 'd', total, 0))::BIGINT AS total_deaths,
       sum(if(type_code = 'd' AND today - past.reportdate < 28, total, 0))::BIGINT AS recent_deaths,
       sum(if(type_code = 'c' AND today - past.reportdate BETWEEN 14 AND 41, total, 0))::BIGINT AS earlier_cases,
       CASE WHEN total_cases > 0 THEN total_deaths / total_cases END AS crude_ratio,
       CASE WHEN earlier_cases > 0 THEN recent_deaths / earlier_cases END AS lagged_ratio
FROM (SELECT DISTINCT statefips, reportdate AS today FROM state_totals) JOIN state_totals past USING (statefips)
WHERE past.reportdate <= today
GROUP BY statefips, today
