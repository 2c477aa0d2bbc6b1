SELECT
    topic_label, sentiment, week_start, source,
    count() AS feedback_count,
    {{mean_confidence}} AS avg_confidence,
    {{mean_score}} AS avg_sentiment_score
FROM ({{pairs}})
GROUP BY ALL
