WITH files AS (
    SELECT
        file_path,
        header,
        'questionnaire' AS layout,
        'manual' AS source,
        ['feedback_id', 'feedback_text', 'rating', 'customer_name', 'date', NULL] AS wanted
    FROM ({{described_files}})
    WHERE is_selected AND suffix(file_path, '_survey_answers.csv')
)
SELECT file_path, source, source_id, raw_text, rating, author, feedback_date, product_name
FROM ({{parsed_records}})
WHERE is_row
