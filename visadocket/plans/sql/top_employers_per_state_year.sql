SELECT fiscal_year, worksite_state,
    (row_number() OVER (market ORDER BY count(*) DESC, employer_name))::INT AS list_rank,
    employer_name, count(*) AS filings, count(*) / sum(count(*)) OVER market AS filing_share
FROM enriched
WHERE fiscal_year IS NOT NULL AND worksite_state IS NOT NULL AND employer_name IS NOT NULL
GROUP BY fiscal_year, worksite_state, employer_name
WINDOW market AS (PARTITION BY fiscal_year, worksite_state)
QUALIFY list_rank <= 25
