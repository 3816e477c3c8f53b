WITH wages AS (
    SELECT wage_unit_of_pay, periods_per_year(wage_unit_of_pay) AS factor,
        CASE WHEN wage_unit_of_pay ILIKE '%bi%' THEN 26 ELSE factor END AS corrected_factor,
        wage_rate_of_pay_from * factor AS wage,
        wage_rate_of_pay_from * corrected_factor AS corrected
    FROM stored_filings
)
SELECT wage_unit_of_pay, count(*) AS filings, factor, corrected_factor,
    median(finite(wage)) AS median_wage, median(finite(corrected)) AS corrected_median_wage
FROM wages GROUP BY ALL
