SELECT fiscal_year, received_year, count(*) AS filings, min(primary_date) AS first_date,
    max(primary_date) AS last_date
FROM enriched GROUP BY ALL
