-- Every case's latest version as it stood after each release.
SELECT as_of, conformed_rows.*
FROM (SELECT DISTINCT release_id AS as_of FROM release_rows)
JOIN conformed_rows ON release_id <= as_of
QUALIFY row_number() OVER (PARTITION BY as_of, case_number
    ORDER BY version_date DESC NULLS FIRST, release_id DESC, row_id DESC) = 1
