SELECT year_type, year_no, count(*) AS filings, min(primary_date) AS first_date,
    max(primary_date) AS last_date, count(DISTINCT received_month)::INT AS months_covered
FROM by_year GROUP BY ALL
