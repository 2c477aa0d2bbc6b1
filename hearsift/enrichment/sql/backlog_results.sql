-- The results that enriching the backlog appends, without their new ids.
SELECT *, 'word-list-1' AS ai_model_used, 'v1.0' AS processing_version
FROM ({{score_sentiment}})
JOIN ({{classify_topic}}) USING (feedback_id)
JOIN ({{extract_keywords}}) USING (feedback_id)
JOIN ({{summarize_text}}) USING (feedback_id)
SEMI JOIN ({{pending_feedback}}) USING (feedback_id)
