SELECT year_type, year_no,
    (make_date(year_no, 1, 1) - to_months(3 * (year_type = 'Fiscal Year')::INT))::DATE AS first_day,
    (first_day + INTERVAL 1 YEAR)::DATE - 1 AS last_day,
    year_no = max(year_no) OVER (PARTITION BY year_type) AS is_default
FROM (SELECT DISTINCT year_type, year_no FROM by_year WHERE year_no IS NOT NULL)
