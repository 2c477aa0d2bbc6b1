SELECT
    feedback_id,
    raw_feedback.is_processed AS was_processed,
    feedback_id IN (SELECT feedback_id FROM processed_feedback) AS is_processed
FROM raw_feedback
