WITH requests AS (
    SELECT fiscal_year, COLUMNS('_employment$|^change_employer$'),
        try_cast(regexp_extract(
            amended_petition, '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1
        ) AS DOUBLE) AS amended_petition
    FROM enriched WHERE fiscal_year IS NOT NULL
), totals AS (
    SELECT fiscal_year, ground, coalesce(sum(n) FILTER (finite(n) > 0), 0) AS positions
    FROM requests UNPIVOT INCLUDE NULLS (n FOR ground IN (COLUMNS(* EXCLUDE (fiscal_year))))
    GROUP BY ALL
)
SELECT *, positions / nullif(sum(positions) OVER (PARTITION BY fiscal_year), 0) AS position_share
FROM totals
