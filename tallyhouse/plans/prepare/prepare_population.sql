SELECT row_id, state_code AS statefips, state_code || county_code AS countyfips,
       census2010pop AS pop2010, popestimate2019 AS pop2019
FROM population_estimates
WHERE sumlev = '050'
