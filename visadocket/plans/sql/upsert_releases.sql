WITH incoming AS (
    SELECT source_tag, latest_rows.* EXCLUDE (row_id, release_id, version_date, primary_date,
        received_year, received_month, fiscal_year, worksite_location, employer_location)
    FROM latest_rows LEFT JOIN releases USING (release_id)
), rivals AS (
    SELECT *, false AS is_new FROM stored_filings
    UNION ALL BY NAME
    SELECT *, true AS is_new FROM incoming
)
SELECT * EXCLUDE (is_new),
    CASE WHEN NOT is_new THEN 'kept'
        WHEN count(*) OVER (PARTITION BY case_number) = 1 THEN 'inserted'
        ELSE 'updated' END AS merge_action
FROM rivals
QUALIFY row_number() OVER (PARTITION BY case_number
    ORDER BY coalesce(decision_date, received_date) DESC NULLS FIRST, is_new DESC) = 1
