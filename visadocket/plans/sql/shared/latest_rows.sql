-- The latest version of each case.
SELECT * FROM conformed_rows
QUALIFY row_number() OVER (
    PARTITION BY case_number ORDER BY version_date DESC NULLS FIRST, release_id DESC, row_id DESC
) = 1
