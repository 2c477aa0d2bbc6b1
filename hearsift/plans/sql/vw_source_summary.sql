SELECT
    source,
    count() AS total_feedback,
    count() FILTER (sentiment = 'positive') AS positive_count,
    count() FILTER (sentiment = 'negative') AS negative_count,
    {{mean_score}} AS avg_sentiment_score,
    min(feedback_date) AS earliest_feedback,
    max(feedback_date) AS latest_feedback
FROM ({{pairs}})
GROUP BY ALL
