SELECT
    * REPLACE (
        round(sentiment_score, 3)::DECIMAL(4, 3) AS sentiment_score,
        round(topic_confidence, 3)::DECIMAL(4, 3) AS topic_confidence
    )
FROM model_responses ANTI JOIN ({{plans/check_response_rules}}) USING (response_id)
