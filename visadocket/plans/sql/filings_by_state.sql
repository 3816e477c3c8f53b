SELECT worksite_state, count(*) AS filings,
    (row_number() OVER (ORDER BY count(*) DESC, worksite_state))::INT AS list_rank
FROM enriched WHERE received_year = 2023 AND worksite_state IS NOT NULL GROUP BY worksite_state
