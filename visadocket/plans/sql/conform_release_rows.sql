SELECT conformed_rows.* EXCLUDE (version_date), source_tag
FROM conformed_rows LEFT JOIN releases USING (release_id)
