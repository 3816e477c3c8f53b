SELECT (row_number() OVER (
        ORDER BY coalesce(decision_date, received_date) NULLS LAST, case_number NULLS LAST
    ))::INT AS row_no,
    strftime(primary_date, '%Y-%m-%d') AS primary_date_str, 'FY' || fiscal_year AS fy_label,
    quarter(primary_date + INTERVAL 3 MONTH)::INT AS fiscal_quarter,
    employer_name, job_title, soc_code, soc_title, worksite_state, wage_annual_from
FROM enriched WHERE fiscal_year = 2023 QUALIFY row_no <= 50
