-- uses: current_counts, residents
SELECT *, 100000 * cases / population AS case_rate, 100000 * deaths / population AS death_rate,
       rank() OVER (PARTITION BY statefips ORDER BY case_rate DESC) AS state_rank,
       rank() OVER (ORDER BY case_rate DESC) AS nation_rank
FROM (
    SELECT statefips, countyfips, population,
           sum(if(type_code = 'c', quantity, 0))::BIGINT AS cases,
           sum(if(type_code = 'd', quantity, 0))::BIGINT AS deaths
    FROM current_counts NATURAL JOIN residents
    GROUP BY ALL
)
