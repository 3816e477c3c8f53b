SELECT selection_id,
    'selection_' || year_no || CASE WHEN is_fiscal THEN '_FY.csv' ELSE '_CY.csv' END AS name_suffix,
    count(primary_date) AS row_count, min(primary_date) AS first_date,
    max(primary_date) AS last_date
FROM dated_criteria LEFT JOIN matches USING (selection_id) GROUP BY ALL
