-- Each stored filing under its calendar year and under its fiscal year.
SELECT *, 'Calendar Year' AS year_type, received_year AS year_no FROM enriched
UNION ALL
SELECT *, 'Fiscal Year', fiscal_year FROM enriched
