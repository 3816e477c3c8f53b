WITH titles AS (
    SELECT 'job_title' AS list_name, job_title_norm AS title FROM enriched
    UNION ALL
    SELECT 'soc_title', soc_title_norm FROM enriched
)
SELECT list_name, title,
    (row_number() OVER (PARTITION BY list_name ORDER BY count(*) DESC, title))::INT AS list_rank
FROM titles GROUP BY list_name, title QUALIFY list_rank <= 200
