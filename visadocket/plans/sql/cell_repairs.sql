WITH cells AS (
    SELECT DISTINCT row_id, release_id, column_name, raw_value, trim(raw_value, ' ') AS cell,
        column_name LIKE '%date' AS is_date,
        list_position(['one', 'two', 'three', 'four', 'five', 'six', 'seven', 'eight', 'nine',
            'ten'], lower(cell)) AS word_value
    FROM release_cells
    WHERE NOT is_missing AND typed_value IS NULL
), repairs AS (
    SELECT *, 'serial_day' AS rule,
        (DATE '1899-12-30' + try_cast(cell AS INT))::VARCHAR AS repaired_value
    FROM cells WHERE is_date AND regexp_full_match(cell, '[345]\d{4}')
    UNION ALL
    SELECT *, 'day_first', array_to_string(list_select(string_split(cell, '.'), [2, 1, 3]), '/')
    FROM cells WHERE is_date AND regexp_full_match(cell, '\d\d?\.\d\d?\.\d{4}')
        AND try_strptime(cell, '%d.%m.%Y') IS NOT NULL
    UNION ALL
    SELECT *, 'money', translate(cell, '$, USD', '')
    FROM cells
    WHERE NOT is_date AND regexp_full_match(cell, '\$?(\d{1,3}(,\d{3})+|\d+)(\.\d+)?( USD)?')
    UNION ALL
    SELECT *, 'number_word', word_value::VARCHAR FROM cells WHERE NOT is_date AND word_value > 0
    UNION ALL
    SELECT *, 'wage_period', regexp_extract(cell, '\d{4}')
    FROM cells WHERE column_name = 'pw_oes_year'
        AND regexp_full_match(cell, '\d\d?/\d\d?/\d{4} - \d\d?/\d\d?/\d{4}')
)
SELECT row_id, release_id, column_name, raw_value, rule, repaired_value FROM repairs
