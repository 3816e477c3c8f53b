WITH checked AS (
    SELECT DISTINCT row_id, release_id, case_number,
        coalesce(decision_date, received_date) AS version_date,
        list_filter([
            CASE WHEN decision_date::DATE < received_date::DATE THEN 'decided_before_received' END,
            CASE WHEN end_date::DATE < begin_date::DATE THEN 'ends_before_begin' END,
            CASE WHEN normalized(case_number) = '' THEN 'no_case_number' END,
            CASE WHEN version_date IS NULL THEN 'no_version_date' END,
            CASE WHEN wage_rate_of_pay_from <= 0 THEN 'wage_not_positive' END,
            CASE WHEN wage_rate_of_pay_to < wage_rate_of_pay_from THEN 'wage_range_reversed' END
        ], lambda fault: fault IS NOT NULL) AS faults
    FROM typed_rows
)
SELECT row_id, release_id, case_number, faults,
    CASE WHEN len(faults) > 0 THEN 'quarantined'
        WHEN row_number() OVER (PARTITION BY case_number, len(faults)
            ORDER BY version_date DESC, release_id DESC, row_id DESC) = 1 THEN 'published'
        ELSE 'superseded' END AS outcome
FROM checked
