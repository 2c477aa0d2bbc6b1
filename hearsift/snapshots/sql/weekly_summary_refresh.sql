WITH counted AS (
    SELECT * EXCLUDE (source), unnest([source, NULL]) AS source
    FROM ({{plans/pairs}})
    WHERE week_start NOTNULL
)
SELECT
    week_start,
    source,
    {{plans/sentiment_figures}},
    first(topic_label ORDER BY on_topic DESC, topic_label) AS top_topic,
    max(on_topic) AS top_topic_count,
    CASE
        WHEN min(processed_at) >= TIMESTAMPTZ '2025-06-16 00:00:00+00' THEN 'inserted'
        WHEN max(processed_at) >= TIMESTAMPTZ '2025-06-16 00:00:00+00' THEN 'updated'
        ELSE 'unchanged'
    END AS row_change
FROM (
    SELECT *, count() OVER (PARTITION BY week_start, source, topic_label) AS on_topic FROM counted
)
GROUP BY week_start, source
