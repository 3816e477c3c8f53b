WITH shares AS (
    SELECT fiscal_year, soc_code, count(*) AS n,
        count(*) / sum(count(*)) OVER (PARTITION BY fiscal_year, soc_code) AS share
    FROM enriched
    WHERE employer_name_norm != '' AND fiscal_year IS NOT NULL AND soc_code IS NOT NULL
    GROUP BY fiscal_year, soc_code, employer_name_norm
)
SELECT fiscal_year, soc_code, sum(n)::BIGINT AS filings, count(*) AS employers,
    sum(share * share) AS hhi, list_sum(max(share, 4)) AS top4_share
FROM shares GROUP BY ALL
