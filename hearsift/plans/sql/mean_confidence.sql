(round(1000 * sum(topic_confidence) / count(topic_confidence)) / 1000)::DECIMAL(5, 3)
