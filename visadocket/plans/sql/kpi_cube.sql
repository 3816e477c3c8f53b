SELECT year_type, year_no, grouping(worksite_state) = 1 AS all_states, worksite_state,
    count(*) AS filings, count(DISTINCT employer_name_norm) AS employers,
    median(wage_annual_from) AS median_wage
FROM by_year WHERE year_no IS NOT NULL
GROUP BY year_type, year_no, ROLLUP (worksite_state)
HAVING all_states OR worksite_state IS NOT NULL
