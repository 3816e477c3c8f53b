WITH selected AS (
    SELECT quarter(primary_date + INTERVAL 3 MONTH) AS quarter_no
    FROM enriched WHERE fiscal_year = (SELECT max(fiscal_year) FROM enriched)
)
SELECT n::INT AS fiscal_quarter, count(quarter_no) AS filings
FROM range(1, 5) quarters(n) LEFT JOIN selected ON quarter_no = n GROUP BY n
