WITH spellings AS (
    SELECT employer_name_norm, employer_name, count(*) AS n
    FROM enriched WHERE employer_name_norm != '' GROUP BY ALL
)
SELECT employer_name_norm, count(*) AS spellings, sum(n)::BIGINT AS filings,
    first(employer_name ORDER BY n DESC, employer_name) AS main_spelling, max(n) AS main_filings
FROM spellings GROUP BY ALL HAVING count(*) > 1
