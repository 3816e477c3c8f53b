WITH counts AS (
    SELECT worksite_state, date_trunc('month', primary_date)::TIMESTAMP AS month, count(*) AS n
    FROM enriched WHERE worksite_state IS NOT NULL AND primary_date IS NOT NULL GROUP BY ALL
), grid AS (
    SELECT worksite_state,
        unnest((SELECT generate_series(min(month), max(month), INTERVAL 1 MONTH) FROM counts))
            AS month
    FROM (SELECT DISTINCT worksite_state FROM counts)
)
SELECT worksite_state, strftime(month, '%Y-%m') AS received_month, coalesce(n, 0) AS filings,
    (sum(filings) OVER (series ROWS 11 PRECEDING))::BIGINT AS filings_12m,
    filings / lag(n, 12) OVER series - 1 AS growth
FROM grid LEFT JOIN counts USING (worksite_state, month)
WINDOW series AS (PARTITION BY worksite_state ORDER BY month)
