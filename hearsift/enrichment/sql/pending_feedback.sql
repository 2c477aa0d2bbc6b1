SELECT
    feedback_id,
    source,
    ingested_at,
    row_number() OVER (ORDER BY ingested_at, feedback_id) AS queue_position
FROM raw_feedback ANTI JOIN processed_feedback USING (feedback_id)
WHERE NOT is_processed
