WITH choices AS (
    SELECT weeks, unnest(['all', 'amazon', 'twitter', 'support', 'yelp']) AS channel
    FROM (SELECT unnest([4, 8, 12]) AS weeks)
),
shown AS (
    FROM choices
    LEFT JOIN ({{pairs}})
        ON feedback_date BETWEEN DATE '2025-06-23' - 7 * weeks AND DATE '2025-06-22'
        AND channel IN ('all', split_part(source, '_', 1))
),
pains AS (
    SELECT weeks, channel, first(topic_label ORDER BY n DESC, topic_label) AS topic, max(n) AS most
    FROM (
        SELECT weeks, channel, topic_label, count() AS n
        FROM shown WHERE sentiment = 'negative' GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    weeks,
    channel,
    count(sentiment) AS total_feedback,
    (round(1000 * sum((sentiment = 'positive')::INT) / count()) / 10)::DECIMAL(4, 1)
        AS positive_pct,
    (round(1000 * sum((sentiment = 'negative')::INT) / count()) / 10)::DECIMAL(4, 1)
        AS negative_pct,
    (round(1000 * sum(topic_confidence) / count(topic_confidence)) / 10)::DECIMAL(4, 1)
        AS avg_confidence_pct,
    min(topic) AS top_pain_point,
    ifnull(min(most), 0) AS pain_mentions
FROM shown LEFT JOIN pains USING (weeks, channel)
GROUP BY ALL
