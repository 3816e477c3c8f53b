WITH entries AS (
    SELECT selection_id, unnest(['employer', 'job_title', 'occupation']) AS panel,
        unnest([employer_name, job_title_norm, soc_code]) AS label,
        unnest(['', '', soc_title_norm]) AS detail
    FROM matches
)
SELECT selection_id, panel,
    (row_number() OVER (
        PARTITION BY selection_id, panel ORDER BY count(*) DESC, label, detail
    ))::INT AS list_rank,
    label, detail, count(*) AS filings
FROM entries WHERE label IS NOT NULL
GROUP BY selection_id, panel, label, detail QUALIFY list_rank <= 25
