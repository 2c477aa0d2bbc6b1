WITH pairs AS ({{pairs}})
SELECT
    CASE source
        WHEN 'amazon_review' THEN 'Amazon Reviews'
        WHEN 'twitter' THEN 'Twitter/X'
        WHEN 'support_ticket' THEN 'Support Tickets'
        WHEN 'yelp' THEN 'Yelp'
        ELSE 'Other'
    END AS source_name,
    count() AS feedback_count,
    round(100 * count() / (SELECT count() FROM pairs))::INT AS pct
FROM pairs
GROUP BY source_name
