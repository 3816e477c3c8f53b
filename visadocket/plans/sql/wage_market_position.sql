WITH offers AS (
    SELECT employer_name_norm, round(wage_annual_from) AS wage,
        rank() OVER (PARTITION BY fiscal_year, soc_code ORDER BY wage) - 1 AS lower_wages,
        count(*) OVER (PARTITION BY fiscal_year, soc_code, wage) AS equal_wages,
        count(*) OVER (PARTITION BY fiscal_year, soc_code) AS market_size
    FROM enriched WHERE fiscal_year IS NOT NULL AND soc_code IS NOT NULL AND wage IS NOT NULL
)
SELECT employer_name_norm, count(*) AS filings,
    avg((lower_wages + equal_wages / 2) / market_size) AS mean_percentile
FROM offers WHERE employer_name_norm != '' GROUP BY ALL
