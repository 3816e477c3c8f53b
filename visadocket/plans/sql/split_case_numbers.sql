SELECT normalized(case_number) AS case_number_norm,
    count(DISTINCT case_number) AS spellings, count(*) AS row_count,
    list(DISTINCT case_number ORDER BY case_number) AS case_numbers
FROM (SELECT case_number FROM typed_rows UNION ALL SELECT case_number FROM stored_filings)
GROUP BY 1
HAVING spellings > 1 AND case_number_norm != ''
