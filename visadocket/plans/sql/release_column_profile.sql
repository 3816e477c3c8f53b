SELECT release_id, column_name, count(*) AS row_count,
    count(*) FILTER (is_missing) AS missing_cells,
    count(*) FILTER (NOT is_missing AND typed_value IS NULL) AS unreadable_cells,
    count(DISTINCT typed_value) AS distinct_values,
    (max(length(raw_value)) FILTER (NOT is_missing))::INT AS max_length
FROM release_cells GROUP BY ALL
