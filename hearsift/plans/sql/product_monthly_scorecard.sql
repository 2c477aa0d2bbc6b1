WITH reviews AS (
    SELECT *, make_date(year(feedback_date), month(feedback_date), 1) AS month_start
    FROM ({{pairs}})
    WHERE product_name NOTNULL AND feedback_date NOTNULL
),
months AS (
    SELECT
        product_name, month_start,
        count() AS review_count,
        {{mean_rating}} AS avg_star_rating,
        {{mean_score}} AS avg_ai_sentiment,
        {{negative_share}} AS negative_pct
    FROM reviews
    GROUP BY ALL
),
complaints AS (
    SELECT
        product_name, month_start,
        first(topic_label ORDER BY n DESC, topic_label) AS top_complaint
    FROM (
        SELECT product_name, month_start, topic_label, count() AS n
        FROM reviews WHERE sentiment = 'negative' GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    months.*,
    (negative_pct - lag(negative_pct) OVER (PARTITION BY product_name ORDER BY month_start))
        ::DECIMAL(5, 2) AS negative_delta,
    top_complaint
FROM months LEFT JOIN complaints USING (product_name, month_start)
