-- Typed release rows with their helper columns and version date.
SELECT *,
    coalesce(decision_date, received_date) AS version_date,
    coalesce(received_date, decision_date, begin_date, original_cert_date, end_date)
        AS primary_date,
    year(primary_date)::INT AS received_year,
    strftime(primary_date, '%Y-%m') AS received_month,
    year(primary_date + INTERVAL 3 MONTH)::INT AS fiscal_year,
    concat(worksite_city, ', ', worksite_state) AS worksite_location,
    concat(employer_city, ', ', employer_state) AS employer_location
FROM typed_rows
