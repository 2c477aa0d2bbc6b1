SELECT
    topic_label,
    count() AS feedback_count,
    (round(1000 * sum(topic_confidence) / (10 * count(topic_confidence))) / 100)::DECIMAL(3, 2)
        AS avg_confidence,
    first(mood ORDER BY alike DESC, mood) AS sentiment
FROM (
    SELECT *, sentiment AS mood, count() OVER (PARTITION BY topic_label, sentiment) AS alike
    FROM ({{dashboard_pairs}})
)
GROUP BY topic_label
