FROM processed_feedback
QUALIFY
    row_number() OVER (PARTITION BY feedback_id ORDER BY processed_at DESC, processed_id DESC) = 1
