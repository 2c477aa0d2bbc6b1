SELECT file_path, source, source_id, raw_text, rating, author, feedback_date, product_name
FROM ({{folder_records}})
WHERE is_row
