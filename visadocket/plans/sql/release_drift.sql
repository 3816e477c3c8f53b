WITH shares AS (
    SELECT release_id, column_name, CASE WHEN is_missing THEN '' ELSE raw_value END AS value,
        count(*) / sum(count(*)) OVER (PARTITION BY release_id, column_name) AS share,
        dense_rank() OVER (ORDER BY release_id) AS release_no
    FROM release_cells
    WHERE column_name IN ('case_status', 'visa_class', 'full_time_position', 'employer_state',
        'worksite_state', 'wage_unit_of_pay', 'pw_unit_of_pay', 'pw_wage_level')
    GROUP BY 1, 2, 3
), shifts AS (
    SELECT release_no, column_name, value, later.release_id,
        coalesce(later.share, 0) - coalesce(earlier.share, 0) AS shift
    FROM shares AS later
    FULL JOIN (SELECT * REPLACE (release_no + 1 AS release_no) FROM shares) AS earlier
        USING (release_no, column_name, value)
)
SELECT max(release_id) AS release_id, column_name, sum(abs(shift)) / 2 AS drift,
    first(value ORDER BY shift DESC, value) AS rising_value, max(shift) AS gain
FROM shifts
WHERE release_no > 1
GROUP BY release_no, column_name
HAVING count(release_id) > 0
