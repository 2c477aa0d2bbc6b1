WITH items AS (
    SELECT feedback_id, is_processed, count(processed_id) AS result_count
    FROM raw_feedback FULL JOIN processed_feedback USING (feedback_id)
    GROUP BY ALL
)
SELECT feedback_id, 'several_results' AS problem, result_count FROM items WHERE result_count > 1
UNION ALL
SELECT feedback_id, 'flag_without_result', 0 FROM items WHERE is_processed AND result_count = 0
UNION ALL
SELECT feedback_id, 'result_without_flag', result_count
FROM items WHERE NOT is_processed AND result_count > 0
UNION ALL
SELECT feedback_id, 'no_feedback', result_count FROM items WHERE is_processed ISNULL
