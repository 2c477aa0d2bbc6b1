(round(1000 * sum(sentiment_score) / count(sentiment_score)) / 1000)::DECIMAL(5, 3)
