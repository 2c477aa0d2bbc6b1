WITH cues AS (
    SELECT DISTINCT lower(term) AS word, topic_label AS topic
    FROM cue_terms
    WHERE kind = 'topic' AND topic_label IN ({{plans/topic_list}})
),
winners AS (
    SELECT
        feedback_id,
        first(topic ORDER BY hits DESC, topic) AS winner,
        (round(1000 * max(hits) / sum(hits)) / 1000)::DECIMAL(4, 3) AS topic_confidence
    FROM (
        SELECT feedback_id, topic, count() AS hits
        FROM ({{words}}) JOIN cues USING (word)
        GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT
    feedback_id,
    CASE
        WHEN winner NOTNULL THEN winner
        WHEN sentiment = 'positive' THEN 'General Positive'
        WHEN sentiment = 'negative' THEN 'General Negative'
        ELSE 'Other'
    END AS topic_label,
    topic_confidence
FROM ({{score_sentiment}}) LEFT JOIN winners USING (feedback_id)
