WITH counts AS (
    SELECT employer_name_norm, count(*) FILTER (fiscal_year = 2022) AS filings_before,
        count(*) FILTER (fiscal_year = 2023) AS filings_after
    FROM enriched WHERE employer_name_norm != '' AND fiscal_year IN (2022, 2023) GROUP BY ALL
)
SELECT *,
    CASE WHEN filings_before > 0 THEN rank() OVER (ORDER BY filings_before DESC) END AS rank_before,
    CASE WHEN filings_after > 0 THEN rank() OVER (ORDER BY filings_after DESC) END AS rank_after,
    rank_before - rank_after AS rank_gain
FROM counts
