count() AS total_feedback,
count() FILTER (sentiment = 'positive') AS positive_count,
count() FILTER (sentiment = 'neutral') AS neutral_count,
count() FILTER (sentiment = 'negative') AS negative_count,
(round(10000 * positive_count / total_feedback) / 100)::DECIMAL(5, 2) AS positive_pct,
{{negative_share}} AS negative_pct,
{{mean_score}} AS avg_sentiment_score
