WITH latest AS (
    FROM processed_feedback
    QUALIFY row_number() OVER (
        PARTITION BY feedback_id, ai_model_used ORDER BY processed_at DESC, processed_id DESC
    ) = 1
),
compared AS (
    SELECT
        a.ai_model_used AS model_a,
        b.ai_model_used AS model_b,
        a.sentiment = b.sentiment AS same_sentiment,
        a.topic_label = b.topic_label AS same_topic,
        abs(a.sentiment_score - b.sentiment_score) AS gap
    FROM latest a JOIN latest b USING (feedback_id)
    WHERE a.ai_model_used < b.ai_model_used
)
SELECT
    model_a,
    model_b,
    count() AS feedback_count,
    (round(10000 * count() FILTER (same_sentiment) / count()) / 100)::DECIMAL(5, 2)
        AS sentiment_agree_pct,
    (round(10000 * count() FILTER (same_topic) / count()) / 100)::DECIMAL(5, 2) AS topic_agree_pct,
    (round(1000 * sum(gap) / count(gap)) / 1000)::DECIMAL(5, 3) AS avg_score_gap
FROM compared
GROUP BY ALL
