SELECT * EXCLUDE (updated_at) FROM (${export_indicator_records})
