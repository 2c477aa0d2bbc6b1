SELECT
    product_name,
    count() AS review_count,
    {{mean_rating}} AS avg_star_rating,
    {{mean_score}} AS avg_ai_sentiment,
    count() FILTER (sentiment = 'positive') AS positive_count,
    count() FILTER (sentiment = 'negative') AS negative_count
FROM ({{pairs}})
GROUP BY ALL
HAVING count(product_name) > 4
ORDER BY avg_ai_sentiment NULLS LAST, product_name
LIMIT 20
