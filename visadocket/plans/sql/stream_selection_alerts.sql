WITH arrived AS (
    SELECT DISTINCT row_id, release_id, worksite_state, soc_code,
        normalized(employer_name) AS employer, normalized(job_title) AS job,
        normalized(soc_title) AS occupation
    FROM typed_rows
)
SELECT selection_id, release_id, count(*) AS matched_rows, max(row_id) AS last_row_id
FROM criteria JOIN arrived ON state IS NULL OR state = worksite_state
WHERE (prefix = '' OR starts_with(soc_code, prefix))
    AND (coalesce(len(job_titles), 0) = 0 OR list_contains(job_titles, job))
    AND (coalesce(len(soc_titles), 0) = 0 OR list_contains(soc_titles, occupation))
    AND try(regexp_matches(employer, employer_pattern))
    AND try(regexp_matches(job, job_pattern))
GROUP BY ALL
