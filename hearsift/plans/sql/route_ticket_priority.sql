WITH tickets AS (
    SELECT
        feedback_id,
        source_id,
        ingested_at,
        CASE
            WHEN topic_label = 'Billing Issue' THEN 'billing'
            WHEN topic_label IN ('Bug / Error', 'Performance Issue') THEN 'engineering'
            WHEN topic_label = 'Shipping / Delivery' THEN 'logistics'
            WHEN topic_label IN ('UI/UX Issue', 'Feature Request', 'Feature Praise') THEN 'product'
            ELSE 'front desk'
        END AS team,
        regexp_matches(
            lower(raw_text),
            '\b(urgent|urgently|asap|immediately|outage|fraud|overcharged|charged twice|'
                || 'data loss|wipes|wiped|locked out|unsafe|lawyer)\b'
        ) AS has_urgent_wording,
        [
            if(sentiment = 'negative', ('negative', 2), NULL),
            if(sentiment_score <= -0.6, ('strongly negative', 1), NULL),
            if(
                sentiment != 'positive' AND team IN ('billing', 'engineering'),
                ('money or defect', 2),
                NULL
            ),
            if(rating <= 2, ('low rating', 1), NULL),
            if(has_urgent_wording, ('urgent wording', 2), NULL),
            if(sentiment ISNULL, ('not assessed yet', 2), NULL)
        ].list_filter(lambda signal: signal NOTNULL) AS signals,
        ifnull(list_sum([signal[2] FOR signal IN signals]), 0)::INT AS points
    FROM ({{tickets}}) LEFT JOIN ({{latest_results}}) USING (feedback_id)
)
SELECT
    feedback_id,
    source_id,
    ingested_at,
    team,
    ['low', 'normal', 'high', 'urgent'][least(points // 2, 3) + 1] AS priority,
    points,
    ifnull(array_to_string([signal[1] FOR signal IN signals], ', '), '') AS reasons,
    row_number() OVER (PARTITION BY team ORDER BY points DESC, ingested_at, feedback_id)
        AS queue_position
FROM tickets
