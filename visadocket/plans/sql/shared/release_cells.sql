-- One row per cell of release_rows, raw and typed.
WITH raw AS (
    FROM (SELECT * EXCLUDE (secondary_entity_name, case_notes) FROM release_rows)
    UNPIVOT INCLUDE NULLS (raw_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id, release_id))))
), typed AS (
    FROM (SELECT DISTINCT row_id, COLUMNS(* EXCLUDE (row_id, release_id))::VARCHAR FROM typed_rows)
    UNPIVOT (typed_value FOR column_name IN (COLUMNS(* EXCLUDE (row_id))))
)
SELECT *, raw_value IS NULL OR is_marker(raw_value) AS is_missing
FROM raw LEFT JOIN typed USING (row_id, column_name)
