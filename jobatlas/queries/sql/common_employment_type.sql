SELECT employment_type, max(cumulative_of_employment_type) AS max FROM {{running_count_by_type}} GROUP BY ALL
