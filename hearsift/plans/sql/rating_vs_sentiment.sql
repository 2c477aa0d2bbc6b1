SELECT
    *,
    (round(10000 * feedback_count / sum(feedback_count) OVER same_class) / 100)::DECIMAL(5, 2)
        AS pct_of_class
FROM (
    SELECT
        ai_model_used,
        CASE WHEN rating >= 4 THEN 'positive' WHEN rating > 2 THEN 'neutral' ELSE 'negative' END
            AS rating_class,
        sentiment,
        count() AS feedback_count
    FROM ({{pairs}})
    WHERE rating NOTNULL
    GROUP BY ALL
)
WINDOW same_class AS (PARTITION BY ai_model_used, rating_class)
