WITH arrivals AS (
    SELECT release_id, case_number, count(*) AS copies,
        release_id = min(release_id) OVER (PARTITION BY case_number) AS is_new
    FROM typed_rows GROUP BY release_id, case_number
)
SELECT a.release_id, sum(copies)::BIGINT AS rows_read,
    count(*) FILTER (is_new) AS cases_inserted,
    count(*) FILTER (NOT is_new AND s.release_id = a.release_id) AS cases_updated,
    count(*) FILTER (s.release_id != a.release_id) AS cases_ignored,
    (SELECT count(*) FROM snapshots WHERE as_of = a.release_id) AS table_rows
FROM arrivals a
JOIN snapshots s ON s.as_of = a.release_id AND s.case_number IS NOT DISTINCT FROM a.case_number
GROUP BY a.release_id
