-- The rows that a load of staged_feedback appends, without their new ids.
SELECT * REPLACE (round(rating, 1)::DECIMAL(2, 1) AS rating), false AS is_processed
FROM (FROM staged_feedback WHERE len({{plans/feedback_violations}}) = 0)
ANTI JOIN raw_feedback USING (source, source_id)
QUALIFY source_id ISNULL OR stage_id = min(stage_id) OVER (PARTITION BY source, source_id)
