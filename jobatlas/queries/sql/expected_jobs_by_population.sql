WITH cities AS (SELECT city, country, population, num_of_jobs FROM {{jobs_per_capita}} WHERE population > 0),
line AS (
    SELECT covar_pop(ln(num_of_jobs), ln(population)) / var_pop(ln(population)) AS slope,
           avg(ln(num_of_jobs)) - slope * avg(ln(population)) AS intercept
    FROM cities HAVING count(DISTINCT population) > 1
)
SELECT cities.*, slope AS elasticity, exp(intercept + slope * ln(population)) AS expected_jobs,
       num_of_jobs / expected_jobs AS opportunity
FROM cities LEFT JOIN line ON true
