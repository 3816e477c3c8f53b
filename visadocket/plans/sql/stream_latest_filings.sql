SELECT * EXCLUDE (version_date) FROM latest_rows
