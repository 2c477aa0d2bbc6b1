SELECT
    topic_label,
    count() AS negative_count,
    {{mean_score}} AS avg_sentiment_score,
    {{mean_confidence}} AS avg_confidence
FROM processed_feedback
WHERE sentiment = 'negative'
GROUP BY ALL
ORDER BY negative_count DESC, topic_label
LIMIT 10
