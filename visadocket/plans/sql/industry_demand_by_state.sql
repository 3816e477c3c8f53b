WITH counts AS (
    SELECT worksite_state, left(naics_code, 2) AS sector, count(*) AS filings,
        sum(coalesce(finite(total_worker_positions), 0)) AS positions
    FROM stored_filings WHERE worksite_state IS NOT NULL AND regexp_full_match(sector, '[0-9]{2}')
    GROUP BY ALL
)
SELECT *, (filings / sum(filings) OVER (PARTITION BY worksite_state))
    / (sum(filings) OVER (PARTITION BY sector) / sum(filings) OVER ()) AS location_quotient
FROM counts
