SELECT
    sentiment,
    count() AS total,
    (round(10000 * count() / (SELECT count() FROM processed_feedback)) / 100)::DECIMAL(5, 2) AS pct
FROM processed_feedback
GROUP BY sentiment
