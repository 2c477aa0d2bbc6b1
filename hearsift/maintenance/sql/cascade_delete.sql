SELECT feedback_id, source, count(processed_id) AS result_count
FROM raw_feedback
ANTI JOIN delete_requests USING (feedback_id)
LEFT JOIN processed_feedback USING (feedback_id)
GROUP BY ALL
