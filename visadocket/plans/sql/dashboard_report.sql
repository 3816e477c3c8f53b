WITH selected AS (
    SELECT * FROM enriched WHERE received_year = (SELECT max(received_year) FROM enriched)
)
SELECT * FROM selection_panels(selected)
UNION ALL
SELECT 'month', received_month, '', count(*)
FROM enriched WHERE received_month IS NOT NULL GROUP BY ALL
