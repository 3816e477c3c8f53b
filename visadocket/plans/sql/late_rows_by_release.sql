SELECT release_id, source_tag,
    count(*) FILTER (day BETWEEN period_start AND period_end) AS on_time_rows,
    count(*) FILTER (day < period_start) AS late_rows,
    count(*) FILTER (day >= period_start AND day > period_end) AS early_rows,
    count(*) FILTER (day IS NULL) AS undated_rows,
    (median(period_start - day) FILTER (day < period_start))::DOUBLE AS median_days_late
FROM (SELECT DISTINCT row_id, release_id, version_date::DATE AS day FROM conformed_rows)
JOIN releases USING (release_id)
GROUP BY ALL
