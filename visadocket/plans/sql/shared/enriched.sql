-- stored_filings as the dashboard loads it.
SELECT * REPLACE (finite(wage_annual_from) AS wage_annual_from)
FROM (
    SELECT *,
        coalesce(received_date, decision_date, begin_date, original_cert_date, end_date)
            AS primary_date,
        year(primary_date)::INT AS received_year,
        strftime(primary_date, '%Y-%m') AS received_month,
        year(primary_date + INTERVAL 3 MONTH)::INT AS fiscal_year,
        normalized(employer_name) AS employer_name_norm,
        normalized(job_title) AS job_title_norm,
        normalized(soc_title) AS soc_title_norm,
        wage_rate_of_pay_from * periods_per_year(wage_unit_of_pay) AS wage_annual_from
    FROM stored_filings
)
