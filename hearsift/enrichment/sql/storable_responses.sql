-- The results that storing model_responses appends, without their new ids.
SELECT
    feedback_id,
    * EXCLUDE (feedback_id, responded_at, error_message),
    'v1.0' AS processing_version
FROM ({{valid_responses}}) ANTI JOIN processed_feedback USING (feedback_id)
QUALIFY row_number() OVER (PARTITION BY feedback_id ORDER BY responded_at, response_id) = 1
