WITH stored AS (
    FROM (SELECT case_number AS case_key, coalesce(decision_date, received_date) AS version_date,
        CASE WHEN typeof(COLUMNS(*)) = 'DOUBLE' AND COLUMNS(*)::VARCHAR = '-0.0' THEN '0.0'
            ELSE COLUMNS(*)::VARCHAR END FROM stored_filings)
    UNPIVOT INCLUDE NULLS (
        before FOR column_name IN (COLUMNS(* EXCLUDE (case_key, version_date))))
), incoming AS (
    FROM (SELECT case_number AS case_key, version_date, release_id, row_id,
        COLUMNS(* EXCLUDE (version_date, release_id, row_id))::VARCHAR FROM latest_rows)
    UNPIVOT INCLUDE NULLS (
        after FOR column_name IN (COLUMNS(* EXCLUDE (case_key, version_date, release_id, row_id))))
), differences AS (
    SELECT incoming.*, before
    FROM incoming JOIN stored ON incoming.case_key IS NOT DISTINCT FROM stored.case_key
        AND incoming.column_name = stored.column_name
    WHERE before IS DISTINCT FROM after
        AND (incoming.version_date IS NULL OR incoming.version_date >= stored.version_date)
)
SELECT case_key AS case_number, release_id, row_id,
    coalesce(list(column_name ORDER BY column_name) FILTER (before IS NULL), []) AS filled_columns,
    coalesce(list(column_name ORDER BY column_name) FILTER (after IS NULL), []) AS cleared_columns,
    coalesce(list(column_name ORDER BY column_name) FILTER (before != after), []) AS changed_columns
FROM differences
GROUP BY ALL
