SELECT count(*) AS filings, count(DISTINCT employer_name_norm) AS employers,
    median(wage_annual_from) AS median_wage
FROM enriched WHERE fiscal_year = 2023 AND worksite_state = 'CA'
