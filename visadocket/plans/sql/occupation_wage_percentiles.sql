SELECT fiscal_year, soc_code, count(*) AS filings,
    quantile_cont(wage_annual_from, 0.1) AS p10, quantile_cont(wage_annual_from, 0.25) AS p25,
    quantile_cont(wage_annual_from, 0.5) AS p50, quantile_cont(wage_annual_from, 0.75) AS p75,
    quantile_cont(wage_annual_from, 0.9) AS p90
FROM enriched
WHERE fiscal_year IS NOT NULL AND soc_code IS NOT NULL AND wage_annual_from IS NOT NULL
GROUP BY ALL
