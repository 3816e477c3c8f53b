SELECT case_number, row_id, release_id, case_status, version_date,
    count(DISTINCT row_id) OVER (PARTITION BY case_number) AS versions,
    row_id NOT IN (SELECT row_id FROM latest_rows) AS differs
FROM conformed_rows
QUALIFY row_number() OVER (
    PARTITION BY case_number ORDER BY version_date DESC NULLS LAST, release_id DESC, row_id DESC
) = 1
