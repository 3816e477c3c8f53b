SELECT bin_start, bin_start + 10000 AS bin_end, count(*) AS filings
FROM (SELECT floor(wage_annual_from / 10000) * 10000 AS bin_start FROM enriched
    WHERE fiscal_year = 2023 AND wage_annual_from IS NOT NULL)
GROUP BY ALL
