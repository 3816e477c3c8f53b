SELECT case_number, soc_code, wage_annual_from,
    median(wage_annual_from) OVER occupation AS median_wage,
    CASE WHEN wage_annual_from > 4 * median_wage THEN 'high'
        WHEN wage_annual_from < median_wage / 4 THEN 'low' END AS direction
FROM enriched WHERE soc_code IS NOT NULL
WINDOW occupation AS (PARTITION BY soc_code)
QUALIFY count(wage_annual_from) OVER occupation >= 20 AND median_wage > 0 AND direction IS NOT NULL
