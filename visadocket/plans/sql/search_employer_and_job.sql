SELECT case_number, employer_name, job_title,
    strftime(primary_date, '%Y-%m-%d') AS primary_date_str,
    quarter(primary_date + INTERVAL 3 MONTH)::INT AS fiscal_quarter, 'FY' || fiscal_year AS fy_label
FROM enriched
WHERE received_year = 2023 AND regexp_matches(employer_name_norm, 'SYSTEMS|SOFT.*INC')
    AND regexp_matches(job_title_norm, 'ENGINEER|^DATA')
