SELECT job_title_norm, count(*) AS filings,
    (row_number() OVER (ORDER BY count(*) DESC, job_title_norm))::INT AS list_rank
FROM enriched WHERE received_year = 2023 AND contains(employer_name_norm, 'CONSULTING')
GROUP BY job_title_norm QUALIFY list_rank <= 25
