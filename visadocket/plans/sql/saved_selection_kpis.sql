SELECT selection_id, year_no, count(employer_name_norm) AS filings,
    count(DISTINCT employer_name_norm) AS employers, median(wage_annual_from) AS median_wage
FROM dated_criteria LEFT JOIN matches USING (selection_id) GROUP BY ALL
