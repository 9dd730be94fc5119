WITH employers AS (
    SELECT city, country, company_name, count(*) AS jobs,
           count(*) / sum(count(*)) OVER (PARTITION BY city, country) AS share
    FROM {{parts/placed_jobs}} WHERE company_name <> 'none'
    GROUP BY city, country, company_name
)
SELECT city, country, sum(jobs)::BIGINT AS num_of_jobs, count(*) AS employers,
       first(company_name ORDER BY jobs DESC, company_name) AS top_employer, max(share) AS top_share,
       sum(share * share) AS concentration
FROM employers GROUP BY city, country
