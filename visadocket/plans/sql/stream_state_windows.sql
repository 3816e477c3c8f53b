WITH placed AS (
    SELECT *, date_trunc('week', received_date)::DATE - unnest([0, 7, 14, 21]) AS window_start
    FROM (SELECT DISTINCT * FROM typed_rows)
    WHERE received_date IS NOT NULL AND worksite_state IS NOT NULL
)
SELECT worksite_state, window_start, window_start + 28 AS window_end, count(*) AS row_count,
    sum(coalesce(total_worker_positions, 0)) AS positions
FROM placed GROUP BY ALL
