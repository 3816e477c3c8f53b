SELECT received_month, date_trunc('month', primary_date)::DATE AS month_start, count(*) AS filings
FROM enriched WHERE primary_date IS NOT NULL GROUP BY ALL
