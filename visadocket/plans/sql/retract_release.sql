WITH versions AS (
    SELECT *, row_number() OVER (PARTITION BY case_number
        ORDER BY coalesce(decision_date, received_date) DESC NULLS FIRST,
            release_id DESC NULLS LAST, row_id DESC) AS place
    FROM (
        SELECT * FROM stored_filings
        UNION ALL BY NAME
        SELECT typed_rows.*, source_tag FROM typed_rows LEFT JOIN releases USING (release_id)
    )
), remaining AS (
    SELECT * FROM versions WHERE release_id IS DISTINCT FROM 23
    QUALIFY place = min(place) OVER (PARTITION BY case_number)
)
SELECT retracted.case_number, remaining.* EXCLUDE (case_number, row_id, release_id, place),
    if(remaining.place IS NULL, 'removed', 'restored') AS retract_action,
    retracted.row_id AS retracted_row_id
FROM versions AS retracted
LEFT JOIN remaining ON retracted.case_number IS NOT DISTINCT FROM remaining.case_number
WHERE retracted.place = 1 AND retracted.release_id = 23
