WITH offers AS (
    SELECT *, prevailing_wage * periods_per_year(pw_unit_of_pay) AS annual_floor,
        wage_annual_from / annual_floor AS ratio
    FROM enriched
)
SELECT fiscal_year, pw_wage_level, count(*) AS filings, count(*) FILTER (ratio < 0.99) AS underpaid,
    median(finite(ratio)) AS median_ratio
FROM offers WHERE fiscal_year IS NOT NULL AND wage_annual_from > 0 AND finite(annual_floor) > 0
GROUP BY ALL
