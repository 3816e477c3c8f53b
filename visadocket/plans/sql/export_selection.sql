SELECT primary_date, fiscal_year, received_year, worksite_state, employer_name, job_title,
    soc_code, soc_title, wage_annual_from, wage_unit_of_pay
FROM enriched WHERE fiscal_year = 2023 AND starts_with(soc_code, '15-')
