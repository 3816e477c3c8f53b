WITH months AS (
    SELECT *, unnest(generate_series(date_trunc('month', begin_date), end_date, INTERVAL 1 MONTH))
        ::DATE AS month_start
    FROM stored_filings WHERE normalized(case_status) = 'CERTIFIED' AND worksite_state IS NOT NULL
)
SELECT worksite_state, month_start, count(*) AS filings,
    sum(coalesce(finite(total_worker_positions), 0)) AS positions
FROM months WHERE month_start >= begin_date::DATE GROUP BY ALL
