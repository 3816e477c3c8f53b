-- Each stored filing once per saved selection that it matches.
SELECT selection_id, enriched.*
FROM dated_criteria
JOIN enriched ON year_no = CASE WHEN is_fiscal THEN fiscal_year ELSE received_year END
WHERE (state IS NULL OR state = worksite_state)
    AND (prefix = '' OR starts_with(soc_code, prefix))
    AND (coalesce(len(job_titles), 0) = 0 OR list_contains(job_titles, job_title_norm))
    AND (coalesce(len(soc_titles), 0) = 0 OR list_contains(soc_titles, soc_title_norm))
    AND try(regexp_matches(employer_name_norm, employer_pattern))
    AND try(regexp_matches(job_title_norm, job_pattern))
