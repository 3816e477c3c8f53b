SELECT employer_name, count(*) AS filings,
    (row_number() OVER (ORDER BY count(*) DESC, employer_name))::INT AS list_rank
FROM enriched WHERE fiscal_year = 2023 AND employer_name IS NOT NULL
GROUP BY employer_name QUALIFY list_rank <= 25
