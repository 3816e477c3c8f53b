WITH cohorts AS (
    SELECT employer_name_norm, min(fiscal_year) AS cohort_year,
        count(*) OVER (PARTITION BY min(fiscal_year)) AS cohort_size
    FROM enriched WHERE employer_name_norm != '' GROUP BY employer_name_norm
)
SELECT cohort_year, fiscal_year, count(DISTINCT employer_name_norm) AS employers,
    employers / cohort_size AS retention
FROM enriched JOIN cohorts USING (employer_name_norm)
WHERE fiscal_year IS NOT NULL GROUP BY cohort_year, fiscal_year, cohort_size
