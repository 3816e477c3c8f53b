-- The saved selections, with the latest year in place of a missing one.
SELECT *, coalesce(pick_year, CASE WHEN is_fiscal
    THEN (SELECT max(fiscal_year) FROM enriched)
    ELSE (SELECT max(received_year) FROM enriched) END) AS year_no
FROM criteria
