FROM raw_feedback
WHERE source = 'support_ticket'
QUALIFY source_id ISNULL
    OR row_number() OVER (PARTITION BY source_id ORDER BY ingested_at, feedback_id) = 1
