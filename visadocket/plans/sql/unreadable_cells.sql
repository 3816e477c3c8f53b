SELECT DISTINCT row_id, column_name, release_id,
    CASE WHEN ends_with(column_name, '_date') THEN 'date' ELSE 'number' END AS expected, raw_value
FROM release_cells WHERE NOT is_missing AND typed_value IS NULL
