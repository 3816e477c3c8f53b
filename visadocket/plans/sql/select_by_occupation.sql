SELECT *, strftime(primary_date, '%Y-%m-%d') AS primary_date_str,
    quarter(primary_date + INTERVAL 3 MONTH)::INT AS fiscal_quarter, 'FY' || fiscal_year AS fy_label
FROM enriched
WHERE fiscal_year = 2023 AND worksite_state = 'CA' AND starts_with(soc_code, '15-12')
    AND job_title_norm IN ('SOFTWARE ENGINEER', 'SOFTWARE DEVELOPER', 'DATA ENGINEER')
    AND soc_title_norm IN ('SOFTWARE PRACTITIONERS', 'SOFTWARE CRAFT WORKERS', 'DATA PRACTITIONERS')
