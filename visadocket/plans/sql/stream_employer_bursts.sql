WITH days AS (
    SELECT normalized(employer_name) AS employer_name_norm, received_date::DATE AS day,
        count(DISTINCT row_id) AS row_count
    FROM typed_rows WHERE employer_name_norm != '' AND day IS NOT NULL GROUP BY ALL
), gaps AS (
    SELECT *, day - lag(day) OVER (PARTITION BY employer_name_norm ORDER BY day) AS gap FROM days
), numbered AS (
    SELECT *, count(*) FILTER (gap > 3) OVER (PARTITION BY employer_name_norm ORDER BY day) AS burst
    FROM gaps
)
SELECT employer_name_norm, min(day) AS first_day, max(day) AS last_day,
    sum(row_count)::BIGINT AS row_count
FROM numbered GROUP BY employer_name_norm, burst HAVING sum(row_count) >= 5
