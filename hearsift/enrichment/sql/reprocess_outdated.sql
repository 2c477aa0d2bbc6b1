WITH latest AS ({{plans/latest_results}})
SELECT
    feedback_id, false AS reprocessed, sentiment, sentiment_score, topic_label, topic_confidence,
    processing_version
FROM latest
WHERE processing_version = 'v2.0'
UNION ALL
SELECT feedback_id, true, sentiment, sentiment_score, topic_label, topic_confidence, 'v2.0'
FROM ({{score_sentiment}}) JOIN ({{classify_topic}}) USING (feedback_id)
WHERE feedback_id
    IN (SELECT feedback_id FROM latest WHERE processing_version IS DISTINCT FROM 'v2.0')
