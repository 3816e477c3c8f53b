SELECT
    list_filter(
        [COLUMNS(lambda name: NOT regexp_matches(
            name, '_date$|^total_|_employment$|^change_|^wage_rate|^prevailing|_year$'))],
        lambda cell: NOT is_marker(cell))[1],
    date_trunc('second', COLUMNS('_date$')),
    CASE WHEN isfinite(COLUMNS('^total_|_employment$|^change_|^wage_rate|^prevailing|_year$'))
        THEN COLUMNS('^total_|_employment$|^change_|^wage_rate|^prevailing|_year$') END
FROM stored_filings
