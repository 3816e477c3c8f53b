WITH outliers AS (
    SELECT *, median(wage_annual_from) OVER occupation AS median_wage
    FROM enriched
    WHERE soc_code IS NOT NULL
    WINDOW occupation AS (PARTITION BY soc_code)
    QUALIFY count(wage_annual_from) OVER occupation >= 20 AND median_wage > 0
        AND wage_annual_from NOT BETWEEN median_wage / 4 AND median_wage * 4
), options AS (
    SELECT case_number, wage_rate_of_pay_from, wage_unit_of_pay, median_wage,
        unnest(['Hour', 'Week', 'Bi-Weekly', 'Month', 'Year']) AS suggested_unit,
        wage_rate_of_pay_from * unnest([2080, 52, 26, 12, 1]) AS suggested_wage
    FROM outliers
)
SELECT * FROM options
WHERE suggested_wage BETWEEN median_wage / 2 AND median_wage * 2
QUALIFY row_number() OVER (
    PARTITION BY case_number ORDER BY abs(ln(suggested_wage / median_wage)), suggested_unit) = 1
