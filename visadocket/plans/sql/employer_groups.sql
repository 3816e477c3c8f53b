WITH RECURSIVE uses AS (
    SELECT employer_name_norm AS name, nullif(employer_fein, '') AS fein, count(*) AS n
    FROM enriched WHERE employer_name_norm != '' GROUP BY ALL
), reached(name, other) AS (
    SELECT name, name FROM uses
    UNION
    SELECT reached.name, b.name FROM reached JOIN uses a ON a.name = other JOIN uses b USING (fein)
)
SELECT name AS employer_name_norm, group_name,
    count(*) OVER (PARTITION BY group_name) AS group_names,
    (sum(sum(n)) OVER (PARTITION BY group_name))::BIGINT AS group_filings
FROM uses JOIN (SELECT name, min(other) AS group_name FROM reached GROUP BY name) USING (name)
GROUP BY name, group_name
