SELECT case_number, (row_number() OVER by_release)::INT AS version_no, row_id,
    release_id AS from_release_id, lead(release_id) OVER by_release AS to_release_id,
    to_release_id IS NULL AS is_current, case_status, version_date, wage_rate_of_pay_from
FROM snapshots WHERE case_number IS NOT NULL AND as_of = release_id
WINDOW by_release AS (PARTITION BY case_number ORDER BY release_id)
