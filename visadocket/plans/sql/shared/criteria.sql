-- The saved selections, with queries and prefix as they are compared.
SELECT selection_id, pick_year, job_titles, soc_titles,
    coalesce(year_type = 'Fiscal Year', false) AS is_fiscal,
    nullif(worksite_state, 'All') AS state,
    upper(trimmed(employer_query)) AS employer_pattern,
    upper(trimmed(job_query)) AS job_pattern,
    trimmed(soc_prefix) AS prefix
FROM selections
