SELECT
    ai_model_used,
    count() AS total_processed,
    {{mean_confidence}} AS avg_topic_confidence,
    {{mean_score}} AS avg_sentiment_magnitude,
    count() FILTER (topic_confidence >= 0.9) AS high_confidence_count,
    (round(10000 * high_confidence_count / count()) / 100)::DECIMAL(5, 2) AS high_confidence_pct
FROM (SELECT * REPLACE (abs(sentiment_score) AS sentiment_score) FROM processed_feedback)
GROUP BY ai_model_used
