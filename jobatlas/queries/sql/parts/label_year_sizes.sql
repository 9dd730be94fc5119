-- Each row of `jobs` with the size of its reporting year, cut by text labels.
SELECT year(date_posted) AS job_post_year, month(date_posted) AS yr,
       count(*) OVER (
           PARTITION BY label BETWEEN '2023-6' AND '2024-6', label >= '2022-6' AND label < '2023-6'
       ) AS num_of_yearly_job
FROM (SELECT date_posted, concat(year(date_posted), '-', month(date_posted)) AS label FROM jobs)
