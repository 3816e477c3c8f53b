SELECT worksite_state, (row_number() OVER (ORDER BY worksite_state))::INT AS list_rank
FROM stored_filings WHERE worksite_state IS NOT NULL GROUP BY worksite_state
