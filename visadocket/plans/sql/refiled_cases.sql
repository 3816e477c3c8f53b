WITH cases AS (
    SELECT *, normalized(case_status) AS status FROM enriched
    WHERE case_number IS NOT NULL AND worksite_state IS NOT NULL
        AND employer_name_norm != '' AND job_title_norm != ''
)
SELECT a.case_number, b.case_number AS refiled_case_number, b.status AS refiled_status,
    (b.received_date::DATE - a.decision_date::DATE)::INT AS gap_days
FROM cases a LEFT JOIN cases b
    ON a.employer_name_norm = b.employer_name_norm AND a.job_title_norm = b.job_title_norm
    AND a.worksite_state = b.worksite_state AND a.case_number != b.case_number
    AND b.received_date::DATE - a.decision_date::DATE BETWEEN 1 AND 90
WHERE a.status IN ('DENIED', 'WITHDRAWN') AND a.decision_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY a.case_number ORDER BY gap_days, b.case_number) = 1
