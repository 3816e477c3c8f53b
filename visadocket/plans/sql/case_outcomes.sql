WITH decided AS (
    SELECT *, normalized(case_status) AS status,
        coalesce(original_cert_date, decision_date)::DATE - received_date::DATE AS days
    FROM enriched WHERE fiscal_year IS NOT NULL
)
SELECT fiscal_year, visa_class, count(*) AS filings,
    count(*) FILTER (status = 'CERTIFIED') AS certified,
    count(*) FILTER (status = 'DENIED') AS denied,
    count(*) FILTER (status = 'WITHDRAWN') AS withdrawn,
    count(*) FILTER (status = 'CERTIFIED - WITHDRAWN') AS certified_withdrawn,
    filings - certified - denied - withdrawn - certified_withdrawn AS other_status,
    denied / filings AS denial_rate, (median(days) FILTER (days >= 0))::DOUBLE AS median_days
FROM decided GROUP BY fiscal_year, visa_class
