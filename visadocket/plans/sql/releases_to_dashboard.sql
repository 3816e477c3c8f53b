WITH selected AS (
    SELECT *, normalized(employer_name) AS employer_name_norm,
        normalized(job_title) AS job_title_norm, normalized(soc_title) AS soc_title_norm,
        wage_rate_of_pay_from * periods_per_year(wage_unit_of_pay) AS wage,
        finite(wage) AS wage_annual_from
    FROM latest_rows
    WHERE fiscal_year = 2025 AND starts_with(soc_code, '15-')
        AND regexp_matches(job_title_norm, 'ENGINEER|DEVELOPER')
)
SELECT * FROM selection_panels(selected)
UNION ALL
SELECT 'quarter', n::VARCHAR, '', count(primary_date)
FROM range(1, 5) quarters(n) LEFT JOIN selected ON quarter(primary_date + INTERVAL 3 MONTH) = n
GROUP BY n
UNION ALL
SELECT 'month', received_month, '', count(*)
FROM latest_rows WHERE received_month IS NOT NULL GROUP BY ALL
