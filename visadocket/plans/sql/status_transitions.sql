WITH versions AS (
    SELECT DISTINCT case_number, version_date, release_id, row_id,
        normalized(case_status) AS to_status
    FROM conformed_rows WHERE case_number IS NOT NULL AND version_date IS NOT NULL
), steps AS (
    SELECT *, lag(to_status) OVER in_order AS from_status,
        version_date::DATE - lag(version_date::DATE) OVER in_order AS days
    FROM versions
    WINDOW in_order AS (PARTITION BY case_number ORDER BY version_date, release_id, row_id)
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT case_number) AS cases,
    median(days)::DOUBLE AS median_days
FROM steps WHERE from_status != to_status GROUP BY ALL
