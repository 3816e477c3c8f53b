SELECT received_month, count(*) AS filings
FROM latest_rows WHERE received_month IS NOT NULL GROUP BY ALL
