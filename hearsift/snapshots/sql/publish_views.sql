WITH views (view_name, column_count, view_rows) AS (
    SELECT 'vw_feedback_enriched', 23, count() FROM ({{plans/vw_feedback_enriched}})
    UNION ALL
    SELECT 'vw_weekly_sentiment_trend', 9, count() FROM ({{plans/vw_weekly_sentiment_trend}})
    UNION ALL
    SELECT 'vw_topic_distribution', 7, count() FROM ({{plans/vw_topic_distribution}})
    UNION ALL
    SELECT 'vw_topic_spikes', 6, count() FROM ({{plans/vw_topic_spikes}})
    UNION ALL
    SELECT 'vw_keyword_frequency', 4, count() FROM ({{plans/vw_keyword_frequency}})
    UNION ALL
    SELECT 'vw_source_summary', 7, count() FROM ({{plans/vw_source_summary}})
)
SELECT *, view_rows AS extract_rows FROM views
