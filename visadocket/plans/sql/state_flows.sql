WITH flows AS (
    SELECT fiscal_year, normalized(employer_state) AS from_state,
        normalized(worksite_state) AS to_state, count(*) AS filings
    FROM enriched WHERE fiscal_year IS NOT NULL AND from_state != '' AND to_state != '' GROUP BY ALL
)
SELECT a.*,
    a.filings / sum(a.filings) OVER (PARTITION BY a.fiscal_year, a.from_state) AS filing_share,
    a.filings - coalesce(b.filings, 0) AS net_filings
FROM flows a LEFT JOIN flows b
    ON a.fiscal_year = b.fiscal_year AND a.from_state = b.to_state AND a.to_state = b.from_state
