WITH surplus AS (
    SELECT
        feedback_id,
        source,
        source_id,
        first(feedback_id) OVER (PARTITION BY source, source_id ORDER BY ingested_at, feedback_id)
            AS kept_feedback_id
    FROM raw_feedback
    WHERE source_id NOTNULL
    QUALIFY feedback_id != kept_feedback_id
)
SELECT surplus.*, count(processed_id) AS results_deleted
FROM surplus LEFT JOIN processed_feedback USING (feedback_id)
GROUP BY ALL
