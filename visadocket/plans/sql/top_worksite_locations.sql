WITH places AS (
    SELECT fiscal_year,
        nullif(normalized(worksite_city), '') || ', ' || nullif(normalized(worksite_state), '')
            AS place,
        count(*) AS filings, count(DISTINCT employer_name_norm) AS employers,
        median(wage_annual_from) AS median_wage
    FROM enriched WHERE fiscal_year IS NOT NULL AND place IS NOT NULL GROUP BY ALL
)
SELECT *,
    (row_number() OVER (PARTITION BY fiscal_year ORDER BY filings DESC, place))::INT AS list_rank
FROM places QUALIFY list_rank <= 25
