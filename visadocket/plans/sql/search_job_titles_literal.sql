SELECT case_number, job_title, job_title_norm, employer_name, wage_annual_from
FROM enriched WHERE fiscal_year = 2023 AND contains(job_title_norm, 'C++')
