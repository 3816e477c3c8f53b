SELECT soc_code, soc_title_norm, count(*) AS filings,
    (row_number() OVER (ORDER BY count(*) DESC, soc_code, soc_title_norm))::INT AS list_rank
FROM enriched WHERE fiscal_year = 2023 AND soc_code IS NOT NULL
GROUP BY soc_code, soc_title_norm QUALIFY list_rank <= 25
