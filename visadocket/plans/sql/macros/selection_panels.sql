(
    SELECT 'kpi' AS panel, unnest(['filings', 'employers', 'median_wage']) AS label, '' AS detail,
        unnest([count(*), count(DISTINCT employer_name_norm), median(wage_annual_from)]) AS amount
    FROM $1
    UNION ALL (SELECT 'employer', employer_name, '', count(*) FROM $1
        WHERE employer_name IS NOT NULL GROUP BY ALL ORDER BY 4 DESC, 2 LIMIT 25)
    UNION ALL (SELECT 'job_title', job_title_norm, '', count(*) FROM $1
        GROUP BY ALL ORDER BY 4 DESC, 2 LIMIT 25)
    UNION ALL (SELECT 'occupation', soc_code, soc_title_norm, count(*) FROM $1
        WHERE soc_code IS NOT NULL GROUP BY ALL ORDER BY 4 DESC, 2, 3 LIMIT 25)
    UNION ALL SELECT 'state', worksite_state, '', count(*) FROM $1
        WHERE worksite_state IS NOT NULL GROUP BY ALL
)
