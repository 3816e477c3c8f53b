SELECT latest_rows.* EXCLUDE (row_id, release_id, version_date), source_tag
FROM latest_rows LEFT JOIN releases USING (release_id)
