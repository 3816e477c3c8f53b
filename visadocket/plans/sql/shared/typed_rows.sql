-- release_rows with missing markers as null, and dates and numbers typed.
-- Adding zero turns -0.0 into 0.0, so that equal numbers are equal as text too.
WITH cells AS (
    SELECT row_id, release_id,
        list_filter([COLUMNS(* EXCLUDE (row_id, release_id))], lambda cell: NOT is_marker(cell))[1]
    FROM (SELECT * EXCLUDE (secondary_entity_name, case_notes) FROM release_rows)
), parsed AS (
    SELECT
        COLUMNS(lambda name: NOT regexp_matches(
            name, '_date$|^total_|_employment$|^change_|^wage_rate|^prevailing|_year$')),
        CASE
            WHEN regexp_full_match(
                COLUMNS('_date$'), ' *\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)? *')
            THEN try_cast(trim(COLUMNS('_date$')) AS TIMESTAMP)
            WHEN regexp_full_match(COLUMNS('_date$'), ' *\d\d?/\d\d?/\d{4} *')
            THEN try_strptime(trim(COLUMNS('_date$')), '%m/%d/%Y')
        END,
        try_cast(regexp_extract(
            COLUMNS('^total_|_employment$|^change_|^wage_rate|^prevailing|_year$'),
            '^ *([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *$', 1) AS DOUBLE) + 0
    FROM cells
)
SELECT
    COLUMNS(lambda name: NOT regexp_matches(
        name, '^total_|_employment$|^change_|^wage_rate|^prevailing|_year$')),
    nullif(nullif(
        COLUMNS('^total_|_employment$|^change_|^wage_rate|^prevailing|_year$'),
        'inf'::DOUBLE), '-inf'::DOUBLE)
FROM parsed
