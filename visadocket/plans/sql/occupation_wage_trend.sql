SELECT soc_code, count(*) AS filings,
    exp(covar_pop(ln(wage_annual_from), fiscal_year) / var_pop(fiscal_year)) AS yearly_factor
FROM enriched
WHERE fiscal_year IS NOT NULL AND soc_code IS NOT NULL AND wage_annual_from BETWEEN 1e4 AND 1e6
GROUP BY ALL HAVING count(*) >= 20 AND count(DISTINCT fiscal_year) > 1
