SELECT * EXCLUDE (uploaded_at) FROM (${sheet_facts})
