WITH counts AS (
    SELECT as_of AS release_id, received_month, count(*) AS n
    FROM snapshots WHERE received_month IS NOT NULL GROUP BY ALL
), succession AS (
    SELECT release_id, lead(release_id) OVER (ORDER BY release_id) AS next_id
    FROM release_rows GROUP BY release_id
), earlier AS (
    SELECT next_id AS release_id, received_month, n AS n_before
    FROM counts JOIN succession USING (release_id) WHERE next_id IS NOT NULL
)
SELECT release_id, received_month, coalesce(n, 0) AS filings,
    filings - coalesce(n_before, 0) AS filings_change
FROM counts FULL JOIN earlier USING (release_id, received_month)
