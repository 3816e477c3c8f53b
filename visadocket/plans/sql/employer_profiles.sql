WITH counted AS (
    SELECT *, count(soc_code) OVER (PARTITION BY employer_name_norm, soc_code) AS code_filings
    FROM enriched WHERE employer_name_norm != ''
)
SELECT employer_name_norm, count(*) AS filings, min(primary_date) AS first_date,
    max(primary_date) AS last_date, count(DISTINCT worksite_state) AS states,
    first(soc_code ORDER BY code_filings DESC, soc_code) AS main_soc_code,
    median(wage_annual_from) AS median_wage
FROM counted GROUP BY ALL
